"""Runnable nutrition jobs: each reads the tables folder and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import alerts, foods
from platewise.operators import meals as meal_ops
from platewise.operators import nutrition as ops
from platewise.plans.common import write_snapshot
from platewise.sources.tables import Tables


def daily_macros(spark: SparkSession, tables_dir: str, start="2026-06-01",
                 end="2026-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.daily_macros(t.meals, t.subjects, start, end)


def daily_nutrition(spark: SparkSession, tables_dir: str, start="2026-06-01",
                    end="2026-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.daily_nutrition(t.meals, t.subjects, start, end)


def daily_summary(spark: SparkSession, tables_dir: str, start="2026-06-01",
                  end="2026-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.daily_summary(t.meals, t.day_notes, t.subjects, start, end)


def list_meals(spark: SparkSession, tables_dir: str, start="2026-06-01",
               end="2026-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.list_meals(t.meals, t.subjects, start, end)


def micronutrient_summary(spark: SparkSession, tables_dir: str, as_of="2026-06-30",
                          days: int = 7) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.micronutrient_summary(t.meals, t.subjects, as_of, days)


def protein_distribution(spark: SparkSession, tables_dir: str, start="2026-06-01",
                         end="2026-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.protein_distribution(t.meals, t.subjects, start, end)


def underreported_days(spark: SparkSession, tables_dir: str, as_of="2026-06-30",
                       days: int = 7) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.underreported_days(t.meals, t.subjects, as_of, days)


def weekday_weekend(spark: SparkSession, tables_dir: str, as_of="2026-06-30",
                    weeks: int = 2) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.weekday_weekend(t.meals, t.subjects, as_of, weeks)


def weekly_retrospective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_retrospective(Tables(spark, tables_dir).daily_summaries)


def weekly_breaches(spark: SparkSession, tables_dir: str, start_week="2025-10-06",
                    end_week="2026-06-22") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.weekly_breaches(t.meals, t.subjects, start_week, end_week)


def population_nutrient_gaps(spark: SparkSession, tables_dir: str, start_week="2025-10-06",
                             end_week="2026-06-22") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.population_nutrient_gaps(
        ops.weekly_breaches(t.meals, t.subjects, start_week, end_week))


def logging_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.logging_streaks(t.meals, t.subjects)


def late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.late_entries(t.meals, t.subjects)


def meal_timing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.meal_timing_profile(t.meals, t.subjects)


def normalize_meals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every meal once with its local days, partitioned by month of effective day.

    Later jobs can read this table and prune whole months from a date filter.
    Rows are range-partitioned on ``(effective_month, subject_id)`` before the
    write: each task holds about one month and a range of subjects, so it writes
    few files, a large month is spread over many tasks, and every file has a
    narrow subject range for skipping.
    """
    t = Tables(spark, tables_dir)
    df = meal_ops.normalize_meals(t.meals, t.subjects).withColumn(
        "effective_month", F.date_format("effective_day", "yyyy-MM"))
    df = df.repartitionByRange("effective_month", "subject_id", "meal_id")
    written = write_snapshot(spark, df, "normalized_meals", partition_by=["effective_month"])
    return written.drop("effective_month")


def chronic_deficiencies(spark: SparkSession, tables_dir: str, start_week="2025-10-06",
                         end_week="2026-06-22") -> DataFrame:
    """Longest and current runs of consecutive weeks under (or, for sodium, over) target."""
    t = Tables(spark, tables_dir)
    return ops.chronic_deficiencies(ops.weekly_breaches(t.meals, t.subjects, start_week, end_week))


def complete_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meals with missing nutrients filled from the typical value of the same food."""
    return foods.complete_nutrients(Tables(spark, tables_dir).meals)


def nutrient_sources(spark: SparkSession, tables_dir: str, as_of="2026-06-30", days: int = 28) -> DataFrame:
    """The five foods that supplied most of each alert nutrient, per subject."""
    t = Tables(spark, tables_dir)
    return foods.nutrient_sources(t.meals, t.subjects, as_of, days)


def portion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meals whose calories do not fit the stated basis of their weight, and those that do."""
    return foods.portion_audit(Tables(spark, tables_dir).meals)


def food_swaps(spark: SparkSession, tables_dir: str, as_of="2026-06-30", days: int = 28) -> DataFrame:
    """For each open alert, which usual foods to replace by which others of similar calories."""
    t = Tables(spark, tables_dir)
    open_alerts = alerts.active_alerts(alerts.episodes_as_of(t.alert_events, as_of))
    return foods.food_swaps(open_alerts, t.meals, t.subjects, as_of, days)
