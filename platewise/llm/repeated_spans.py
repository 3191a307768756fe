"""Removal of passages that other documents already contain, in runs of sentences."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import in_small_steps, keyed, return_free_memory, same_document, stored

RUN = 3
LEAST_WORDS = 8
#: From how many words on a repeated passage goes even where it is only part of a sentence.
PASSAGE = 50
#: A sentence with its closing marks and the white space after it.
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")
WORD = re.compile(r"\s*\S+\s*")
LONG_SENTENCE = 10
CLAUSE = 5
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def text_parts(text: str) -> tuple[list[str], list[int]]:
    """The parts of a text, which add up to it, and the places where sentences begin among them.

    A part is a sentence; those of more than ``LONG_SENTENCE`` words are cut after about
    every ``CLAUSE``-th word.  The words themselves decide where, so a passage is cut alike
    wherever it stands.  The text's end counts as a beginning, too.
    """
    found: list[str] = []
    opening: list[int] = []
    for sentence in SENTENCE.findall(text):
        opening.append(len(found))
        if sentence.count(" ") < LONG_SENTENCE:
            found.append(sentence)
            continue
        begin = end = 0
        for word in WORD.finditer(sentence):
            end = word.end()
            if xxhash.xxh32_intdigest(word[0].strip().lower()) % CLAUSE == 0:
                found.append(sentence[begin:end])
                begin = end
        if begin < len(sentence):
            found.append(sentence[begin:])
    return found, [*opening, len(found)]


def word_counts(parts: list[str]) -> np.ndarray:
    return np.fromiter((len(s.split()) for s in parts), np.int64, len(parts))


def run_bounds(words: np.ndarray, run: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs begin and end (excluded) in a text whose parts have so many ``words``.

    A run is the shortest one of at least ``run`` parts and ``least_words`` words from its
    first part on, or back from its last.  So the runs inside a passage that is long enough
    cover all of it, however short its sentences are.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    place = np.arange(len(total))
    ends = np.maximum(place + run, np.searchsorted(total, total + least_words))
    begins = np.minimum(place - run, np.searchsorted(total, total - least_words, "right") - 1)
    onward, back = ends < len(total), begins >= 0
    found = np.unique(np.concatenate([place[onward] * len(total) + ends[onward],
                                      begins[back] * len(total) + place[back]]))
    return found // len(total), found % len(total)


def run_hashes(parts: list[str], begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run, from sums over the text; it does not depend on the run's place."""
    values = np.fromiter((xxhash.xxh64_intdigest(s.strip().lower()) for s in parts), np.uint64, len(parts))
    powers = np.cumprod(np.full(len(parts), FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(parts), INVERSE, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    return ((total[ends] - total[begins]) * inverse[begins]).view(np.int64)


def repeated_parts(words: np.ndarray, opening: list[int], again: np.ndarray, run: int,
                   least_words: int, passage: int) -> set[int]:
    """The parts of a text to remove, given the numbers of its repeated runs.

    Runs that follow each other are one stretch.  It goes as a whole if the passage behind
    it can have ``passage`` words, counting that it may begin and end inside the parts next
    to it.  A shorter one loses its whole sentences, if they are ``run`` at least with
    ``least_words`` words; a phrase inside a sentence stays.
    """
    begins, ends = run_bounds(words, run, least_words)
    total = np.concatenate([[0], np.cumsum(words)])
    again = np.sort(again)
    removed: set[int] = set()
    for stretch in np.split(again, np.flatnonzero(np.diff(again) > 1) + 1):
        begin, end = begins[stretch[0]], ends[stretch[-1]]
        beside = sum(max(0, words[i] - 1) for i in (begin - 1, end) if 0 <= i < len(words))
        if total[end] - total[begin] + beside < passage:
            first = bisect_left(opening, begin)
            last = bisect_right(opening, end) - 1
            if last - first < run or total[opening[last]] - total[opening[first]] < least_words:
                continue
            begin, end = opening[first], opening[last]
        removed.update(range(begin, end))
    return removed


def sentence_runs(docs: DataFrame, run: int = RUN, least_words: int = LEAST_WORDS) -> DataFrame:
    """``run, doc_id, text_code, number``: a hash of each run of sentences, numbered in each text.

    Case and white space around a sentence do not matter.  See ``run_bounds`` for what a
    run is; shorter ones repeat by chance.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_small_steps(batches):
            hashes = []
            for text in batch["text"]:
                parts, _ = text_parts(text)
                hashes.append(run_hashes(parts, *run_bounds(word_counts(parts), run, least_words)))
            lengths = [len(h) for h in hashes]
            yield pd.DataFrame({
                "run": np.concatenate(hashes),
                "doc_id": batch["doc_id"].astype("Int64").repeat(lengths).array,
                "text_code": batch["text_code"].repeat(lengths).array,
                "number": np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])})

    return keyed(docs).mapInPandas(rows, "run long, doc_id long, text_code binary, number int")


def repeated_runs(docs: DataFrame, run: int = RUN, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, text_code, numbers``: the runs that occur earlier in the corpus.

    The first occurrence, by document id and position, is not among them.  What is known of
    each run is stored before it is joined, so that Spark can split a very common run.
    """
    runs = stored(sentence_runs(docs, run, least_words), "sentence_runs")
    repeated = stored(runs.groupBy("run").count().filter("count > 1").select("run"), "common_runs")
    again = stored(runs.join(repeated, "run", "left_semi"), "repeated_runs")
    place = F.struct("doc_id", "text_code", "number")
    first = stored(again.groupBy("run").agg(F.min(place).alias("first")), "first_runs")
    return again.join(first, "run").filter(~place.eqNullSafe(F.col("first"))).groupBy(
        "doc_id", "text_code").agg(F.collect_set("number").alias("numbers"))


def without_repeated_spans(docs: DataFrame, run: int = RUN, least_words: int = LEAST_WORDS,
                           passage: int = PASSAGE) -> DataFrame:
    """``docs`` without the passages that occur earlier in the corpus.

    These are ``run`` or more whole sentences of ``least_words`` words in all, and parts of
    sentences in passages of about ``passage`` words or more.

    All columns and rows stay; a text that repeats others from end to end becomes empty.
    Null texts stay null, and a text too short for either kind of passage stays as it is.
    Rows repeated exactly are one document, so they do not remove each other.
    """
    repeated = stored(repeated_runs(docs, run, least_words), "repeats")

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        def without(text: str | None, again: np.ndarray | None) -> str | None:
            if text is None or again is None:
                return text
            parts, opening = text_parts(text)
            removed = repeated_parts(word_counts(parts), opening, again, run, least_words, passage)
            return "".join(s for i, s in enumerate(parts) if i not in removed)
        for texts, numbers in batches:
            yield pd.Series([without(t, n) for t, n in zip(texts, numbers, strict=True)], dtype=object)
            del texts, numbers
            return_free_memory()

    joined = docs.join(repeated, same_document(docs, repeated), "left")
    return joined.select(*(cut(docs["text"], repeated["numbers"]).alias("text") if name == "text"
                           else docs[name] for name in docs.columns))
