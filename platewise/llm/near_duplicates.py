"""Join of documents whose word n-grams overlap (Jaccard similarity), over an LSH forest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.components import connected_components
from platewise.llm.links import intersections, links_between, shared_buckets
from platewise.llm.storage import (
    from_sortable,
    in_small_steps,
    keyed,
    return_free_memory,
    same_document,
    sortable,
    stored,
    without_repeated_rows,
)

WORDS = 5
SIMILARITY = 0.8
TREES = 10
LABEL = 8
RECALL = 0.999
ROWS_PER_BLOCK = 1000
SHINGLES_PER_BLOCK = 500_000
KEPT_WORDS = 50_000


def prefix_length(trees: int, label: int, similarity: float, recall: float) -> int:
    """How much of a tree's label two documents must share to be compared.

    Starts at the whole label and shortens it until a pair that is just similar enough
    meets in one of the trees with the probability ``recall``.  More similar pairs meet
    more often.
    """
    for length in range(label, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


class WordHashes(dict):
    """64-bit hashes of words; frequent ones are kept."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < KEPT_WORDS and len(word) < 64:
            self[word] = value
        return value


_HASHES = WordHashes()


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of all runs of ``words`` lower-cased words; a shorter text is one run."""
    parts = text.lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(_HASHES.__getitem__, parts), np.uint64, len(parts))
    count = max(1, len(values) - words + 1)
    runs = np.full(count, len(values[:words]), np.uint64)
    for i in range(min(words, len(values))):
        runs = (runs ^ values[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def sketch(docs: DataFrame, words: int, trees: int, length: int) -> DataFrame:
    """``doc_id, text_code, node, size, keys``.

    ``node`` digests the whole set of n-grams, so documents with equal sets share it.
    ``keys`` number the trie node that the document reaches in each tree after
    ``length`` steps: the minima of as many random orders of its n-grams.
    """
    random = np.random.default_rng(8)
    factors = random.integers(1, 2**63, trees * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mix = random.integers(1, 2**63, (trees, length), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_small_steps(batches):
            nodes, sizes, keys = [], [], []
            for text in batch["text"]:
                runs = shingles(text, words)
                sizes.append(len(runs))
                if not len(runs):
                    nodes.append(None)
                    keys.append(np.zeros(0, np.int64))
                    continue
                nodes.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest())
                minima = np.full(len(factors), 2**64 - 1, np.uint64)
                for start in range(0, len(runs), 4096):
                    orders = runs[start:start + 4096, None] * factors
                    orders ^= orders >> np.uint64(32)
                    minima = np.minimum(minima, orders.min(axis=0))
                label = (minima.reshape(trees, length) + np.uint64(1)) * mix
                prefix = np.bitwise_xor.reduce(label ^ (label >> np.uint64(31)), axis=1)
                keys.append(prefix.view(np.int64))
            yield batch.drop(columns="text").assign(node=nodes, size=sizes, keys=keys)
        _HASHES.clear()
        return_free_memory()

    return keyed(docs).mapInPandas(
        rows, "doc_id long, text_code binary, node binary, size int, keys array<long>")


def similar_documents(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                      trees: int = TREES, label: int = LABEL, recall: float = RECALL) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity from ``similarity`` on.

    Returns ``doc_id, text_code, class_id, n_links, kept``, one row for each document:
    ``n_links`` counts the other documents linked directly, ``class_id`` is the smallest
    id reachable over links, and ``kept`` marks that document.

    Documents with equal n-grams are compared as one.  Candidates share a prefix of their
    sorted label in one of the trees; every candidate pair is then verified on the full
    sets.  Texts without words link with nothing.  Documents without an id take part, but
    do not name a class that has another one.  Rows repeated exactly count once.
    """
    length = prefix_length(trees, label, similarity, recall)
    sketches = stored(sketch(docs, words, trees, length).dropDuplicates(["doc_id", "text_code"]),
                      "sketches")
    # A set is named after its first document, so the smallest name in a component is its class.
    mine = F.concat(sortable(F.col("doc_id")), "text_code")
    classes = stored(
        sketches.filter("node IS NOT NULL").groupBy(F.col("node").alias("ngrams")).agg(
            F.count(F.lit(1)).alias("copies"), F.min(mine).alias("node"),
            F.min_by(F.struct("doc_id", "text_code"), mine).alias("first"),
            F.first("size").alias("size"), F.first("keys").alias("keys")), "ngram_sets")
    meeting = shared_buckets(classes, ROWS_PER_BLOCK, SHINGLES_PER_BLOCK)
    sources = stored(classes.join(meeting, "node").select(
        "node", "copies", "keys", "buckets", "first.doc_id", "first.text_code"), "candidates")

    @F.pandas_udf("binary")
    def payload(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in in_small_steps(batches):
            yield texts.map(lambda text: shingles(text, words).tobytes())
        _HASHES.clear()
        return_free_memory()

    def compare(sets: list, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sets = [np.frombuffer(s, np.uint64) for s in sets]
        sizes = np.array([len(s) for s in sets], float)
        common = intersections(sets, left, right).astype(float)
        union = sizes[left][:, None] + sizes[right] - common
        return common >= similarity * union - 1e-9

    texts = without_repeated_rows(docs.select("doc_id", "text"))
    rows = texts.join(sources, same_document(texts, sources)).select(
        "node", "copies", "keys", "buckets", payload("text").alias("payload"))
    found = stored(links_between(rows, compare), "links")
    groups = connected_components(
        found.select(F.col("node").alias("src"), F.col("neighbour").alias("dst")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    decided = classes.select("node", "ngrams", "copies").join(linked, "node", "left").join(
        groups, "node", "left").select(
        F.col("ngrams").alias("node"), F.coalesce("component", "node").alias("stays"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return (sketches.select("doc_id", "text_code", "node").join(decided, "node", "left")
            .withColumn("stays", F.coalesce("stays", mine))
            .select("doc_id", "text_code", from_sortable(F.col("stays")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links"), (F.col("stays") == mine).alias("kept")))
