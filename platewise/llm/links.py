"""Exact comparison of candidates that share a bucket, in blocks of bounded size.

A bucket may hold thousands of near copies.  It is cut into blocks, each task compares
one pair of blocks as matrices, and only a row for each node comes out: how many links
it found, and a neighbour to be connected with.  Pairs are never written down.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import return_free_memory

Compare = Callable[[list, np.ndarray, np.ndarray], np.ndarray]


def intersections(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  columns: int = 1024) -> np.ndarray:
    """Sizes of the intersections of ``sets[left]`` with ``sets[right]``, as a matrix."""
    total = np.zeros((len(left), len(right)), np.float32)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), columns):
        lo, hi = np.searchsorted(column, (start, start + columns))
        there = np.zeros((len(sets), min(columns, int(shared.sum()) - start)), np.float32)
        there[row[lo:hi], column[lo:hi] - start] = 1
        total += there[left] @ there[right].T
    return total


def shared_buckets(nodes: DataFrame, rows_per_block: int, size_per_block: int) -> DataFrame:
    """``node, buckets``: for nodes that meet another one, the buckets worth comparing.

    ``nodes`` has ``node``, its ``keys`` (long numbers of its buckets) and its ``size``.
    Each bucket comes with the number of blocks to cut it into.  Of buckets with the same
    members only the one with the smallest key is kept.
    """
    member = nodes.select("node", "size", F.explode("keys").alias("bucket"))
    buckets = (member.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
        .filter("n > 1")
        .groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"), F.first("size").alias("size"))
        .select("bucket", F.ceil(F.greatest(F.col("n") / rows_per_block,
                                            F.col("size") / size_per_block)).cast("int")
                .alias("blocks")))
    return member.join(buckets, "bucket").groupBy("node").agg(
        F.collect_list(F.struct("bucket", "blocks")).alias("buckets"))


def links_between(rows: DataFrame, compare: Compare) -> DataFrame:
    """``node, links, neighbour`` for every block in which a node has links.

    ``rows`` has ``node``, ``copies`` (documents it stands for), its ``keys``, the
    ``buckets`` of :func:`shared_buckets` and a ``payload``.  ``compare`` says which of
    the payloads at two lists of positions are linked.  A pair that meets in several
    buckets counts in the one with the smallest key; ``links`` sums the partners' copies.
    """
    def count(bucket: int, low: int, high: int, nodes: np.ndarray, copies: np.ndarray, keys: np.ndarray,
              payload: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if len(nodes) < 2 or not len(left) or not len(right):
            return None
        linked = compare(list(payload), left, right)
        if low == high:
            np.fill_diagonal(linked, False)
        if linked.any():
            earlier = [k[k < bucket] for k in keys]
            if any(map(len, earlier)):
                linked &= intersections(earlier, left, right) == 0
        if not linked.any():
            return None
        links = np.zeros(len(nodes))
        links[left] += linked @ copies[right].astype(float)
        if low != high:
            links[right] += linked.T @ copies[left].astype(float)
        first = np.arange(len(nodes))
        while True:  # the smallest position reachable inside this pair of blocks
            before = first.copy()
            near = np.where(linked, first[right], len(nodes))
            first[left] = np.minimum(first[left], near.min(axis=1))
            near = np.where(linked, first[left][:, None], len(nodes))
            first[right] = np.minimum(first[right], near.min(axis=0))
            if (first == before).all():
                break
        some = np.flatnonzero(links)
        return nodes[some], links[some].astype(np.int64), nodes[first[some]]

    place = ["bucket", "low", "high"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Go through rows sorted by pair of blocks; the last pair waits for the next batch."""
        def finish(rows: pd.DataFrame, borders: list[int]) -> pd.DataFrame:
            columns = [rows[c].to_numpy() for c in ("node", "copies", "keys", "payload", "block")]
            names = rows[place].to_numpy()
            found = [count(*names[i].tolist(), *(c[i:j] for c in columns))
                     for i, j in zip(borders, borders[1:], strict=False) if j - i > 1]
            found = [f for f in found if f]
            return pd.DataFrame({name: np.concatenate([f[i] for f in found]) if found else []
                                 for i, name in enumerate(("node", "links", "neighbour"))})

        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            names = rows[place].to_numpy()
            starts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist()]
            yield finish(rows, starts)
            waiting = rows.iloc[starts[-1]:]
        if waiting is not None:
            yield finish(waiting, [0, len(waiting)])
        del waiting
        return_free_memory()

    member = rows.select("node", "copies", "keys", "payload", F.inline("buckets")).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    spread = member.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    kind = rows.schema["node"].dataType.simpleString()
    return (spread.withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other")).drop("blocks", "other")
            .repartition(*place).sortWithinPartitions(*place)
            .mapInPandas(scan, f"node {kind}, links long, neighbour {kind}"))
