"""Packing of tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths decides how sequences are composed, so the plan
is made on a table of at most ``context`` counts, however many documents there are:

1. enumerate patterns of one to three lengths that fill a sequence exactly;
2. fit how often to repeat each pattern, by non-negative least squares against the
   histogram, and round down to what is there;
3. put the pieces left over into the smallest gap that takes them, longest first.

The plan is a list of segments: "the pieces of length L with ranks r to r+n go to n
consecutive sequences at one offset".  Each task then looks its own pieces up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.windows import row_number_within
from platewise.llm.storage import in_small_steps, stored
from platewise.llm.tokens import token_ids, vocabulary_path

CONTEXT = 2048
END_OF_TEXT = 0
ROWS_PER_BUCKET = 250_000


@dataclass
class Segment:
    """``count`` pieces of one length, from ``rank`` on, at ``offset`` of as many sequences."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def exact_patterns(lengths: np.ndarray, context: int, partners: int = 12) -> np.ndarray:
    """Rows of three ascending lengths (0: none) that add up to ``context``.

    Every pair is there.  Of the triples, each length meets ``partners`` middle lengths
    spread evenly over the possible ones, which keeps the fit small.
    """
    there = np.zeros(context + 1, bool)
    there[lengths] = True
    there[0] = True
    found = {(0, 0, context)} if there[context] else set()
    for a in lengths[lengths < context]:
        rest = context - a
        for b in {0, *np.linspace(1, rest - 1, partners, dtype=int)} if rest > 1 else {0}:
            c = rest - b
            if there[b] and there[c]:
                found.add(tuple(sorted((int(a), int(b), int(c)))))
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats whose pieces come closest to the histogram (least squares).

    Accelerated projected gradient; a pattern touches three lengths at most.
    """
    target = histogram.astype(float)
    target[0] = 0

    def pieces(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, repeats, len(target)) for column in patterns.T)
        total[0] = 0
        return total

    uses = pieces(np.ones(len(patterns)))
    step = 1 / (3 * max(1.0, uses.max()))
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(rounds):
        miss = pieces(y) - target
        after = np.maximum(0, y - step * miss[patterns].sum(axis=1))
        t_after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = after + (t - 1) / t_after * (after - x)
        x, t = after, t_after
    return x


def plan(histogram: np.ndarray, context: int = CONTEXT) -> list[Segment]:
    """Segments that place every piece; ``histogram[n]`` pieces have length ``n``."""
    left, rank = histogram.astype(np.int64).copy(), np.zeros(context + 1, np.int64)
    segments: list[Segment] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        segments.append(Segment(length, int(rank[length]), count, sequence, offset))
        rank[length] += count
        left[length] -= count

    patterns = exact_patterns(np.flatnonzero(left), context)
    repeats = fit_repeats(patterns, left) if len(patterns) else np.zeros(0)
    for i in np.argsort(-repeats, kind="stable"):
        lengths = [int(n) for n in patterns[i] if n]
        count = min([round(repeats[i]), *(int(left[n]) // lengths.count(n) for n in lengths)])
        if count > 0:
            offset = 0
            for length in lengths:
                place(length, count, sequences, offset)
                offset += length
            sequences += count

    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, count)
    open_gaps = np.zeros(context + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            fits = np.flatnonzero(open_gaps[length:])
            if not len(fits):
                each = context // length
                count = int(left[length]) // each or 1
                each = min(each, int(left[length]))
                for k in range(each):
                    place(length, count, sequences, k * length)
                gap, first = context - each * length, sequences
                sequences += count
            else:
                free = length + int(fits[0])
                first, there = gaps[free].pop()
                count = min(there, int(left[length]))
                if there > count:
                    gaps[free].append((first + count, there - count))
                open_gaps[free] = bool(gaps[free])
                place(length, count, first, context - free)
                gap = free - length
            if gap:
                gaps[gap].append((first, count))
                open_gaps[gap] = True
    return segments


def pieces(docs: DataFrame, vocabulary: str | None = None, context: int = CONTEXT) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and the end id.

    Documents longer than ``context`` are cut into full pieces after a shorter first one.
    """
    path = vocabulary or vocabulary_path()
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_ids(path)
        for batch in in_small_steps(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                start = 0
                for piece in range(-(-total // context)):
                    stop = start + ((total - start) % context or context)
                    rows.append((doc_id, piece, start, stop - start,
                                 zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]
                               ).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, vocabulary: str | None = None, context: int = CONTEXT) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there, gapless from 0.

    Null and empty texts are a document of the end id alone; repeated rows are packed
    each.  An empty table gives an empty result.
    """
    cut = stored(pieces(docs, vocabulary, context), "pieces")
    counts = cut.groupBy("length").count().collect()  # at most `context` rows
    histogram = np.zeros(context + 1, np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    # Segments of one length are placed by ascending rank, so a search by rank finds them.
    table = np.array([(s.length, s.rank, s.sequence, s.offset) for s in plan(histogram, context)],
                     dtype=np.int64).reshape(-1, 4)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    span = int(histogram.max()) + 1
    starts = table[:, 0] * span + table[:, 1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch["length"].to_numpy() * span + batch.pop("rank").to_numpy() - 1
            at = np.searchsorted(starts, place, side="right") - 1
            yield batch.assign(sequence_id=table[at, 2] + place - starts[at], offset=table[at, 3])

    buckets = max(64, int(histogram.sum()) // ROWS_PER_BUCKET)
    order = [F.col(c) for c in ("doc_id", "piece", "ids_crc32")]
    ranked = row_number_within(
        cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets))),
        ["length"], "bucket", order, out="rank")
    return ranked.select(*cut.columns, "rank").mapInPandas(
        assign, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                "sequence_id long, offset long")
