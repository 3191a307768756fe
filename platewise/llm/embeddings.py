"""Near duplicates among embedding vectors, found over spherical-cap filters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.components import connected_components
from platewise.llm.links import links_between, shared_buckets
from platewise.llm.storage import from_sortable, sortable, stored

SIMILARITY = 0.98
DIRECTIONS = 256
#: A filter's cap starts this many standard deviations of a random direction from zero.
CAP = 3.7
LEAST_FILTERS = 6
ROWS_PER_BLOCK = 2000


@lru_cache(maxsize=8)
def product_code(dimensions: int, directions: int = DIRECTIONS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the unit directions of the code's two halves."""
    random = np.random.default_rng(dimensions)
    rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
    half = (dimensions + 1) // 2
    halves = [random.normal(size=(directions, size)) for size in (half, max(1, dimensions - half))]
    first, second = (h / np.linalg.norm(h, axis=1, keepdims=True) for h in halves)
    return rotation, first, second


def filters(vector: np.ndarray, cap: float = CAP, least: int = LEAST_FILTERS) -> np.ndarray:
    """Numbers of all filters whose cap holds the unit ``vector``.

    A filter is a pair of half directions, so its inner product is a sum.  Going through
    the first halves from the best on, a search in the sorted second halves lists exactly
    the pairs that exceed the cap, never all pairs.  A vector in fewer than ``least`` caps
    goes to its ``least`` closest filters.
    """
    rotation, first, second = product_code(len(vector))
    turned = vector @ rotation
    half = first.shape[1]
    a = first @ turned[:half]
    b = second @ (turned[half:] if len(turned) > half else np.zeros(1))
    by_a, by_b = np.argsort(-a), np.argsort(-b)
    best = np.sort((a[by_a[:least], None] + b[by_b[:least]]).ravel())[-least]
    bound = min(cap * np.sqrt(2 / len(vector)), best)
    falling = -b[by_b]
    reach = np.searchsorted(falling, a[by_a] - bound, side="right")
    reach = reach[: np.argmin(reach)] if not reach.all() else reach
    return np.concatenate([i * len(b) + by_b[:n] for i, n in zip(by_a, reach, strict=False)] or
                          [np.array([by_a[0] * len(b) + by_b[0]])])


def prepared(vectors: DataFrame) -> DataFrame:
    """``vec_id, node, keys, payload`` of vectors that can link with others.

    ``node`` digests label and components, so exact copies share it; ``keys`` number the
    filters within the label; ``payload`` holds the unit vector in double precision.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for vec_id, label, embedding in zip(batch["vec_id"], batch["label"], batch["embedding"],
                                                strict=True):
                vector = np.array(embedding, dtype=float)
                length = np.linalg.norm(vector) if len(vector) else 0
                if not np.isfinite(length) or not length:
                    continue
                unit = vector / length
                place = (int(label) << 32) | (len(unit) % 2**15) << 16
                node = hashlib.blake2b(vector.tobytes(), digest_size=16, key=str(label).encode()).digest()
                found.append((vec_id, node, np.unique(filters(unit)) + place, unit.tobytes()))
            yield pd.DataFrame(found, columns=["vec_id", "node", "keys", "payload"])

    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"),
                            F.col("embedding").cast("array<double>")).filter(
        "label IS NOT NULL AND embedding IS NOT NULL AND vec_id IS NOT NULL "
        "AND NOT exists(embedding, x -> x IS NULL)")
    return usable.mapInPandas(rows, "vec_id long, node binary, keys array<long>, payload binary")


def close_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors with equal labels whose cosine is ``similarity`` or more.

    Returns ``vec_id, n_links, component_id, kept``, one row for each ``vec_id``.  A vector
    that is null, zero or holds null or non-finite components, and one without a label,
    links with nothing and is its own component.  Rows repeated exactly count once.

    Vectors in a common filter are compared exactly, in double precision, in blocks.
    """
    table = stored(prepared(vectors).dropDuplicates(["vec_id", "node"]), "vectors")
    copies = table.groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest"))
    # From here on a node's name begins with its smallest id, so a component's name tells its id.
    nodes = stored(table.join(copies, "node").filter("vec_id = smallest").select(
        F.concat(sortable(F.col("smallest")), "node").alias("node"), "keys", "payload", "copies",
        F.lit(1).alias("size"), F.col("node").alias("digest")), "distinct_vectors")
    meeting = shared_buckets(nodes, ROWS_PER_BLOCK, ROWS_PER_BLOCK)

    def compare(units: list, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        table = np.frombuffer(b"".join(units)).reshape(len(units), -1)
        return table[left] @ table[right].T >= similarity

    found = stored(links_between(nodes.drop("digest").join(meeting, "node"), compare), "vector_links")
    groups = connected_components(
        found.select(F.col("node").alias("src"), F.col("neighbour").alias("dst")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    decided = nodes.select("node", "digest", "copies").join(linked, "node", "left").join(
        groups, "node", "left").select(
        F.col("digest").alias("node"), from_sortable(F.coalesce("component", "node")).alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    links = table.select("vec_id", "node").join(decided, "node").drop("node")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select(F.col("vec_id").cast("long")).distinct().join(links, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
