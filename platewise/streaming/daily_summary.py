"""Day summaries kept current as meals stream in.

Late meals are always accepted (no watermark), so the state keeps every seen
meal id; each meal counts once even when delivered twice or replayed after a
restart.  Touched ``(subject_id, day)`` totals are upserted per micro-batch;
training notes and derived columns are added when the summaries are read.
At scale, run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.time import local_date
from platewise.operators.meals import effective_instant, with_zone
from platewise.operators.nutrition import (
    SUMMARY_COLUMNS, SUMMARY_NUTRIENTS, summary_values, with_notes)
from platewise.streaming.store import keep_snapshot, latest_per_key, read_state, write_epoch


def running_day_totals(meal_stream: DataFrame, subjects: DataFrame) -> DataFrame:
    """Streaming aggregate: per effective day, meals, on-plan meals and the 13 sums."""
    df = with_zone(meal_stream, subjects)
    df = df.withColumn("day", local_date(effective_instant(), F.col("zone")))
    df = df.dropDuplicates(["meal_id"])
    return df.groupBy("subject_id", "day").agg(
        F.count(F.lit(1)).alias("meals"), F.count_if(F.col("is_on_plan")).alias("meals_on_plan"),
        *[F.sum(c).alias(c) for c in SUMMARY_NUTRIENTS])


def start(meal_stream: DataFrame, subjects: DataFrame, store_dir: str, checkpoint_dir: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream; touched day totals land in ``<store_dir>/touched``."""
    totals = running_day_totals(meal_stream, subjects)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{store_dir}/touched", epoch_id)
        keep_snapshot(batch.sparkSession, f"{store_dir}/touched", batch.schema, ["subject_id", "day"], epoch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_summaries(spark: SparkSession, store_dir: str, day_notes: DataFrame,
                      totals_schema) -> DataFrame:
    """The stored summaries: latest totals per day, derived columns and the day's note."""
    touched = read_state(spark, f"{store_dir}/touched", totals_schema)
    latest = latest_per_key(touched, ["subject_id", "day"])
    out = latest.select("subject_id", "day", *summary_values(latest))
    return with_notes(out, day_notes).withColumnRenamed("day", "summary_date").select(*SUMMARY_COLUMNS)
