"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.llm.storage import keyed, stored
from platewise.plans.common import stored_rows

_SETTINGS = T.StructType([T.StructField("buckets", T.IntegerType())])


def plain_case(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


class DigestIndex:
    """Texts seen so far: one row for each digest, naming the document that stays.

    The table is bucketed and sorted by digest.  A new batch is grouped by digest, meets
    the stored digests in a sort-merge join without moving them, and only digests that
    are new are appended.  Adding a batch again changes nothing.

    A new index gets as many ``buckets`` as asked for; choose them so that one holds some
    ten million texts in the end.  An index that exists keeps its number, and any session
    can open it by its path.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self._spark, self._path = spark, f"{path}/digests"
        settings = stored_rows(spark, f"{path}/settings", _SETTINGS).first()
        if settings is None:
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/settings")
        self._buckets = settings["buckets"] if settings else buckets
        self._table = f"digests_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, keep_code BINARY) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS "
                  f"LOCATION '{self._path}'")

    def digests(self) -> DataFrame:
        return self._spark.table(self._table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Decide about each document of a batch and remember its new texts.

        Returns ``doc_id, text_code, digest, keep_id, group_size, kept``.  Of equal texts
        the document that the index knows stays, else the one with the largest id; if none
        has an id, one of them stays.  ``group_size`` counts the batch's equal documents,
        and the known one if it is not among them.  Null texts count as empty; empty texts
        equal each other; rows that repeat a document exactly count once.
        """
        batch = stored(
            keyed(docs).select("doc_id", "text_code",
                               F.unhex(F.sha2(plain_case(F.col("text")), 256)).alias("digest"))
            .distinct(), "digests")
        groups = batch.groupBy("digest").agg(
            F.max(F.struct("doc_id", "text_code")).alias("largest"), F.count(F.lit(1)).alias("size"))
        new = groups.join(self.digests().hint("merge"), "digest", "left_anti")
        known = stored(groups.join(self.digests().hint("merge"), "digest"), "known_digests")
        fresh = stored(new.select("digest", F.col("largest.doc_id").alias("keep_id"),
                                  F.col("largest.text_code").alias("keep_code"), "size"), "new_digests")
        (fresh.drop("size").repartition(self._buckets, "digest")
         .write.bucketBy(self._buckets, "digest").sortBy("digest").format("parquet")
         .option("path", self._path).mode("append").saveAsTable(self._table))
        stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_code") == F.col("keep_code"))
        there = batch.join(known.select("digest", "keep_id", "keep_code"), "digest").filter(stays).select(
            "digest", F.lit(0).alias("more"))
        sizes = fresh.unionByName(known.join(there, "digest", "left").select(
            "digest", "keep_id", "keep_code", (F.col("size") + F.coalesce("more", F.lit(1))).alias("size")))
        return batch.join(sizes, "digest").select(
            "doc_id", "text_code", "digest", "keep_id", F.col("size").alias("group_size"), stays.alias("kept"))
