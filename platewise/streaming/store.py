"""Epoch-keyed storage for streaming sinks.

``foreachBatch`` writes each micro-batch's output to ``<base>/epoch=<id>``
with overwrite.  A batch replayed after a failure has the same epoch id and
the same input, so it rewrites the same folder: sinks are idempotent.  The
current state of a key is read from the latest epoch that wrote it.

Every so many epochs that state is also written as a snapshot, so a read goes
through one snapshot and the few epochs after it, however long a stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Epochs from one snapshot to the next.
SNAPSHOT_EVERY = 20


def epoch_path(base: str, epoch_id: int) -> str:
    return f"{base}/epoch={epoch_id}"


def write_epoch(df: DataFrame, base: str, epoch_id: int,
                partition_by: Sequence[str] | None = None) -> None:
    if partition_by:
        # One task per partition value, so each epoch writes one file per value.
        df = df.repartition(*partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(epoch_path(base, epoch_id))


def read_epochs(spark: SparkSession, base: str, schema: T.StructType,
                before: int | None = None, through: int | None = None,
                partition_columns: Sequence[T.StructField] = ()) -> DataFrame:
    """All epochs written under ``base`` (optionally only ids < before or <= through),
    with an ``epoch`` column.  Missing folder: no rows."""
    full = T.StructType(list(schema.fields) + list(partition_columns)
                        + [T.StructField("epoch", T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", base).parquet(base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.filter(F.col("epoch") < before)
    if through is not None:
        df = df.filter(F.col("epoch") <= through)
    return df


def snapshot_base(base: str) -> str:
    return f"{base}_snapshots"


def read_state(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None,
               partition_columns: Sequence[T.StructField] = ()) -> DataFrame:
    """Rows that may be the current state of a key, with their ``epoch``: the latest snapshot
    and all epochs after it (optionally only ids < before)."""
    snapshots = read_epochs(spark, snapshot_base(base), schema, before=before, partition_columns=partition_columns)
    newest = snapshots.agg(F.max("epoch")).first()[0]
    epochs = read_epochs(spark, base, schema, before=before, partition_columns=partition_columns)
    if newest is None:
        return epochs
    return snapshots.filter(F.col("epoch") == newest).unionByName(epochs.filter(F.col("epoch") > newest))


def keep_snapshot(spark: SparkSession, base: str, schema: T.StructType, keys: Sequence[str], epoch_id: int,
                  partition_columns: Sequence[T.StructField] = (), every: int | None = None) -> None:
    """Write the state after ``epoch_id`` as a snapshot if one is due.

    A replayed batch writes the same snapshot again.
    """
    if (epoch_id + 1) % (every or SNAPSHOT_EVERY):
        return
    state = read_state(spark, base, schema, before=epoch_id, partition_columns=partition_columns).unionByName(
        read_epochs(spark, base, schema, partition_columns=partition_columns).filter(F.col("epoch") == epoch_id))
    write_epoch(latest_per_key(state, keys), snapshot_base(base), epoch_id, [c.name for c in partition_columns])


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the newest epoch that wrote each key."""
    newest = F.max("epoch").over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).filter(F.col("epoch") == F.col("_newest")) \
        .drop("_newest", "epoch")
