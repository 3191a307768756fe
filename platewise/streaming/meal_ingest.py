"""Meal calls ingested continuously from files of the call feed.

Distinct ``add`` calls (dedup state on ``change_id``) are classified per
micro-batch against the stored meals; accepted rows and the quarantine are
written per epoch, so a replayed batch rewrites its own output and never repeats
or loses a meal.  What earlier epochs wrote is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.operators.ingest import classify_meal_adds
from platewise.sources.schemas import MEALS
from platewise.streaming.store import read_epochs, write_epoch


def start(change_stream: DataFrame, subjects: DataFrame, meals: DataFrame, store_dir: str,
          checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    adds = change_stream.filter(F.col("op") == "add").dropDuplicates(["change_id"])
    accepted_dir, quarantine_dir = f"{store_dir}/accepted", f"{store_dir}/quarantine"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        classified = classify_meal_adds(batch, subjects, meals.select("meal_id")).persist()
        write_epoch(classified.filter(F.size("reasons") == 0).select(*MEALS.fieldNames()),
                    accepted_dir, epoch_id)
        write_epoch(classified.filter(F.size("reasons") > 0).select(
            "change_id", "meal_id", "subject_id", "time_text", F.col("reasons")[0].alias("reason"),
            "reasons"), quarantine_dir, epoch_id)
        classified.unpersist()

    writer = (adds.writeStream.outputMode("append").foreachBatch(apply)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def appended_meals(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_epochs(spark, f"{store_dir}/accepted", MEALS).select(*MEALS.fieldNames())
