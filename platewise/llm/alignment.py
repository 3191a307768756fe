"""Alignment of two tokenizers' tokens over the same text, counted over a corpus.

Texts repeat, so the work is done once for each distinct text: documents are shuffled by
their full text, each text is encoded and aligned once, what it adds to corpus-wide
counts is weighted by how many documents hold it, and its measures go back to all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from platewise.llm.pieces import SPACE, model_path
from platewise.llm.storage import stored
from platewise.llm.tokens import token_ids, vocabulary_path

#: Texts worked on before their results leave the Python worker.
ROWS_PER_STEP = 100
#: Pairs of ids with more than this part of all links are few, so they are broadcast.
COMMON_PAIRS = 200_000
#: The same for texts with more than this part of all documents.
COMMON_TEXTS = 1_000


class TokenPairs:
    """Encodes texts with a byte-pair and a piece vocabulary and says which tokens overlap."""

    def __init__(self, vocabulary: str, model: str):
        self._bytes_encoder = token_ids(vocabulary)
        self._piece_encoder = SentencePieceProcessor(model_file=model)
        pieces = self._piece_encoder
        self._a = np.array(self._bytes_encoder.token_bytes(), dtype=object)
        self._b = np.array([bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                            else pieces.id_to_piece(i).replace(SPACE, " ").encode()
                            for i in range(pieces.get_piece_size())], dtype=object)
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in table]) for table in (self._a, self._b))
        # Ids as text, each with the mark that follows it inside and at the end of a group.
        self._a_names = [f"{i}{mark}" for mark in ",|" for i in range(len(self._a))]
        self._b_names = [f"{i}{mark}" for mark in ",;" for i in range(len(self._b))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both vocabularies; none if they do not stand for the same bytes."""
        a = self._bytes_encoder.encode_plain(f" {text}")
        b = np.array(self._piece_encoder.encode(text, num_threads=1), np.int32)
        whole = f" {text}".encode()
        if not text or b"".join(self._a[a]) != whole or b"".join(self._b[b]) != whole:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        return a, b

    def align(self, text: str) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of tokens, groups and links, the groups, and linked ids with their links.

        A group ends wherever tokens of both kinds end.  Between two neighbouring ends of
        any kind lies exactly one pair of overlapping tokens.
        """
        a, b = self.encode(text)
        if not len(a):
            return 0, 0, 0, 0, "", a, a, a
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        a_next = np.searchsorted(b_ends, a_ends)
        a_closes = b_ends[a_next] == a_ends
        b_closes = np.zeros(len(b), bool)
        b_closes[a_next[a_closes]] = True

        ends = np.sort(np.concatenate([a_ends, b_ends[~b_closes]]))
        pairs = a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, ends)]
        pairs, times = np.unique(pairs, return_counts=True)

        a_group = np.cumsum(a_closes) - a_closes
        b_group = np.cumsum(b_closes) - b_closes
        order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
        names = [*map(self._a_names.__getitem__, (a + a_closes * len(self._a)).tolist()),
                 *map(self._b_names.__getitem__, (b + b_closes * len(self._b)).tolist())]
        groups = "".join([names[i] for i in order.tolist()])[:-1]
        return (len(a), len(b), int(a_closes.sum()), len(ends), groups,
                (pairs >> 32).astype(np.int32), pairs.astype(np.int32), times.astype(np.int32))


@lru_cache(maxsize=1)
def token_pairs(vocabulary: str, model: str) -> TokenPairs:
    """The encoders, loaded once per Python worker."""
    return TokenPairs(vocabulary, model)


def aligned_texts(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Each distinct text of ``docs`` once, with its aligned tokens.

    Returns ``text_code`` (a digest of the text), ``copies`` (rows that hold it), ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``groups`` such as ``a1,a2|b1;a3|b2,b3``, and the
    linked ids ``a`` and ``b`` with the number of links between them in ``times``.  A null
    text counts as empty.  An empty text, and one that the piece vocabulary does not
    reproduce byte by byte, has no tokens.
    """
    paths = vocabulary or vocabulary_path(), model or model_path()
    found = ["n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "times"]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoders = token_pairs(*paths)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_STEP):
                rows = batch[start:start + ROWS_PER_STEP]
                yield pd.concat([rows[["text_code", "copies"]].reset_index(drop=True),
                                 pd.DataFrame(map(encoders.align, rows["text"]), columns=found)], axis=1)

    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    return texts.select(F.unhex(F.md5("text")).alias("text_code"), "copies", "text").mapInPandas(
        align, "text_code binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
               "groups string, a array<int>, b array<int>, times array<int>")


def _links(aligned: DataFrame) -> DataFrame:
    return aligned.select("text_code", "copies", F.inline(F.arrays_zip("a", "b", "times")))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, links, best``: how often two ids are linked in the whole corpus.

    ``best`` marks the pairs that no other pair with the same ``b`` exceeds.
    """
    counts = stored(_links(aligned).groupBy("a", "b").agg(F.sum(F.col("times") * F.col("copies")).alias("links")),
                    "pair_counts")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))  # one row for each id of the vocabulary
    return counts.join(F.broadcast(most), "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def link_measures(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``text_code, n_best, count_sum``: links that are best for their ``b``, and the sum of counts.

    Pairs that hold more than one link in ``common_pairs`` number fewer than that and make
    up most links, so they are broadcast.  Only links of the rare rest are shuffled, and
    none of their pairs is frequent enough to fill a task.
    """
    counts = stored(counts, "counted_pairs")
    least = (counts.agg(F.sum("links")).first()[0] or 0) / common_pairs
    common, rare = counts.filter(F.col("links") > least), counts.filter(F.col("links") <= least)
    pair = ["a", "b"]
    links = _links(aligned).drop("copies")
    found = links.join(F.broadcast(common), pair).unionByName(
        links.join(F.broadcast(common), pair, "left_anti").join(rare, pair))
    return found.groupBy("text_code").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("links")).alias("count_sum"))


def to_documents(docs: DataFrame, measures: DataFrame, common_texts: int = COMMON_TEXTS) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with the ``measures`` of its text.

    Texts with more than one row in ``common_texts`` number fewer than that and are
    broadcast, so that no task receives all copies of one text.
    """
    least = (measures.agg(F.sum("copies")).first()[0] or 0) / common_texts
    common = measures.filter(F.col("copies") > least)
    rows = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_code"))
    return rows.join(F.broadcast(common), "text_code").unionByName(
        rows.join(F.broadcast(common.select("text_code")), "text_code", "left_anti")
        .join(measures.filter(F.col("copies") <= least), "text_code"))


def aligned_documents(docs: DataFrame, aligned: DataFrame) -> DataFrame:
    """``aligned_texts``, as stored by the caller, for every row of ``docs``, with link measures.

    Adds ``n_best`` and ``count_sum`` of :func:`link_measures`; both are 0 without tokens.
    Repeated rows each get a row and count each; no documents give no rows.
    """
    weighed = link_measures(aligned, pair_counts(aligned))
    measures = stored(aligned.drop("a", "b", "times").join(weighed, "text_code", "left")
                      .fillna(0, ["n_best", "count_sum"]), "text_measures")
    return to_documents(docs, measures)
