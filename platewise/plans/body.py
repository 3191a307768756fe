"""Runnable body-measurement jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import body as ops
from platewise.operators import energy
from platewise.plans.common import write_snapshot
from platewise.sources.tables import Tables


def repair_weights(spark: SparkSession, tables_dir: str, low: int = 20, high: int = 300) -> DataFrame:
    """Write the measurements with repaired weights, and list each weight before and after.

    The number of corrected rows is logged.
    """
    stored = Tables(spark, tables_dir).body_metrics
    repaired = write_snapshot(spark, ops.repaired_weights(stored, low, high), "body_metrics")
    before = stored.select("measurement_id", F.col("weight_kg").alias("stored_weight_kg"))
    report = repaired.join(before, "measurement_id").select(
        "measurement_id", "subject_id", "measurement_date", "stored_weight_kg", "weight_kg",
        (~F.col("weight_kg").eqNullSafe(F.col("stored_weight_kg"))).alias("corrected"))
    logging.getLogger(__name__).info("%d weights corrected", report.filter("corrected").count())
    return report


def measurement_reminders(spark: SparkSession, tables_dir: str, as_of="2026-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.measurement_reminders(t.subjects, t.body_metrics, as_of)


def weight_asof(spark: SparkSession, tables_dir: str, start="2026-06-01",
                end="2026-06-30") -> DataFrame:
    return ops.weight_asof(Tables(spark, tables_dir).body_metrics, start, end)


def weight_moving_averages(spark: SparkSession, tables_dir: str, start="2026-06-01",
                           end="2026-06-30") -> DataFrame:
    return ops.weight_moving_averages(Tables(spark, tables_dir).body_metrics, start, end)


def pre_weigh_intake(spark: SparkSession, tables_dir: str, start="2026-06-01",
                     end="2026-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.pre_weigh_intake(t.meals, t.subjects, start, end)


def weight_context(spark: SparkSession, tables_dir: str, start="2026-06-01",
                   end="2026-06-30") -> DataFrame:
    """Context rows, also written as one nested JSON report per row with explicit nulls."""
    t = Tables(spark, tables_dir)
    ctx = write_snapshot(spark, ops.weight_context(t.body_metrics, t.meals, t.subjects, start, end),
                         "weight_context")
    reports = ctx.select("subject_id", "day", F.to_json(F.struct(
        F.struct("weight_date", "weight_kg", "prev_date", "prev_weight_kg").alias("weight"),
        F.struct("avg_7d", "avg_14d").alias("moving_averages"),
        F.struct("mean_sodium_mg", "mean_carbs_g", "mean_kcal", "sodium_above")
        .alias("pre_weigh_intake")), {"ignoreNullFields": "false"}).alias("report"))
    write_snapshot(spark, reports, "weight_context_reports")
    return ctx


def weight_trend(spark: SparkSession, tables_dir: str, as_of="2026-06-30",
                 days: int = 28) -> DataFrame:
    return ops.weight_trend(Tables(spark, tables_dir).body_metrics, as_of, days)


def weight_trend_population(spark: SparkSession, tables_dir: str, first_week_end="2026-01-04",
                            last_week_end="2026-06-28") -> DataFrame:
    """Weekly counts of subjects gaining, losing or holding weight over the trailing 28 days."""
    return ops.weight_trend_population(Tables(spark, tables_dir).body_metrics, first_week_end,
                                       last_week_end)


def maintenance_calories(spark: SparkSession, tables_dir: str, as_of="2026-06-30", days: int = 28,
                         kcal_per_kg: float = 7700) -> DataFrame:
    """The daily calories at which each subject's weight would hold."""
    t = Tables(spark, tables_dir)
    return energy.maintenance_calories(t.meals, t.subjects, t.body_metrics, as_of, days, kcal_per_kg)


def weight_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between weighings, split into probable water and the rest."""
    t = Tables(spark, tables_dir)
    return ops.split_by_water(write_snapshot(
        spark, ops.weight_changes(t.body_metrics, t.meals, t.subjects), "weight_changes"))
