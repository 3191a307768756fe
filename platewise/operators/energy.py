"""Energy balance: intake against the change of weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.body import repaired_weights, weight_trend
from platewise.operators.nutrition import underreported_days

LEAST_DAYS = 7
LEAST_SPAN_DAYS = 14


def maintenance_calories(meals: DataFrame, subjects: DataFrame, body_metrics: DataFrame, as_of,
                         days: int = 28, kcal_per_kg: float = 7700) -> DataFrame:
    """Per subject: the daily calories at which the weight would hold.

    Mean intake on reliably logged days, less what the weight trend stored or used up.
    Subjects without such a day or without a trend have no row.  An estimate is
    ``reliable`` from 7 logged days and 14 days between first and last weighing on.
    """
    logged = underreported_days(meals, subjects, as_of, days).filter("status = 'ok'").groupBy(
        "subject_id").agg(F.count(F.lit(1)).cast("int").alias("ok_days"), F.sum("total_kcal").alias("kcal"))
    trend = weight_trend(repaired_weights(body_metrics), as_of, days)
    both = logged.join(trend, "subject_id").withColumn(
        "mean_kcal", F.col("kcal").cast("double") / F.col("ok_days"))
    span = F.datediff("last_date", "first_date")
    return both.select(
        "subject_id", "ok_days", "mean_kcal", "slope_kg_per_week",
        (F.col("mean_kcal") - F.col("slope_kg_per_week") / 7 * kcal_per_kg).alias("maintenance_kcal"),
        ((F.col("ok_days") >= LEAST_DAYS) & (span >= LEAST_SPAN_DAYS)).alias("reliable"))
