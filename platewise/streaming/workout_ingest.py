"""Nested session logs ingested continuously: headers, flattened sets, new catalog names.

Each micro-batch of distinct logs (dedup state on ``log_id``) writes its
headers and sets, and the catalog names it sees that the catalog lacks.  A
new name's id is a stable hash of its key, so the same name seen in several
batches keeps one id; the catalog view keeps one entry per key, described by
the earliest entry seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.operators import ingest
from platewise.streaming.store import read_epochs, write_epoch


def start(log_stream: DataFrame, subjects: DataFrame, exercises: DataFrame, store_dir: str,
          checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    logs = log_stream.dropDuplicates(["log_id"])

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        write_epoch(ingest.ingest_workouts(batch, subjects), f"{store_dir}/workouts", epoch_id)
        first = ingest.first_entries(batch)
        resolved = ingest.resolve_names(first, exercises).persist()
        write_epoch(resolved.filter(F.col("is_new")), f"{store_dir}/catalog_additions", epoch_id)
        write_epoch(ingest.flatten_sets(batch, exercises, resolved), f"{store_dir}/workout_sets",
                    epoch_id)
        resolved.unpersist()
        batch.unpersist()

    writer = (logs.writeStream.outputMode("append").foreachBatch(apply)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_epochs(spark, path, schema)


def workouts(spark: SparkSession, store_dir: str, schema) -> DataFrame:
    return _read(spark, f"{store_dir}/workouts", schema).drop("epoch").dropDuplicates(["workout_id"])


def workout_sets(spark: SparkSession, store_dir: str, schema) -> DataFrame:
    return _read(spark, f"{store_dir}/workout_sets", schema).drop("epoch") \
        .dropDuplicates(["workout_id", "exercise_pos", "set_number"])


def catalog_additions(spark: SparkSession, store_dir: str, schema) -> DataFrame:
    """One entry per new name key, described by its earliest entry over all batches."""
    adds = _read(spark, f"{store_dir}/catalog_additions", schema)
    w = Window.partitionBy("name_key").orderBy("first_received_at", "first_log_id", "first_pos")
    return adds.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n", "epoch")
