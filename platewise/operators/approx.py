"""Population statistics with bounded error: sketches where exact answers are costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.time import wall_clock
from platewise.operators.meals import daily_totals, meals_on_days

# Relative accuracy parameter of percentile_approx: rank error about 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++): 2^15
# registers, a standard error of about 0.6%.
DISTINCT_RSD = 0.007


def approx_calorie_quantiles(meals: DataFrame, subjects: DataFrame,
                             quantiles=(0.1, 0.5, 0.9)) -> DataFrame:
    """Per effective day: subject-day count and approximate calorie-total percentiles.

    ``percentile_approx`` is a mergeable sketch, so each day is combined from
    partial sketches and no task sorts a whole day.
    """
    days = meals_on_days(meals, subjects, columns=["calories"])
    totals = daily_totals(days, ["calories"]).withColumn(
        "kcal", F.coalesce(F.col("calories"), F.lit(0)).cast("decimal(17,2)"))
    out = totals.groupBy("day").agg(
        F.count(F.lit(1)).alias("subject_days"),
        F.percentile_approx("kcal", list(quantiles), QUANTILE_ACCURACY).alias("q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return out.select("day", "subject_days",
                      *[F.col("q")[i].cast("decimal(17,2)").alias(n) for i, n in enumerate(names)])


def approx_active_subjects(meals: DataFrame) -> DataFrame:
    """Per UTC month of logging: exact distinct meals, approximate distinct subjects.

    The exact count and the sketch run as two aggregates joined on the month:
    combined in one aggregate, Spark would copy every row once per distinct
    aggregate and update a full sketch for each copy.
    """
    month = F.trunc(F.to_date(wall_clock(F.col("logged_at"), F.lit("UTC"))), "month")
    keyed = meals.select(month.alias("month_start"), "meal_id", "subject_id")
    exact = keyed.select("month_start", "meal_id").distinct().groupBy("month_start").agg(
        F.count(F.lit(1)).alias("meals"))
    sketch = keyed.groupBy("month_start").agg(
        F.approx_count_distinct("subject_id", DISTINCT_RSD).alias("active_subjects"))
    return exact.join(sketch, "month_start").select("month_start", "meals", "active_subjects")


def description_key(text) -> F.Column:
    """Trimmed, lower-cased text with each run of white space made one space."""
    collapsed = F.regexp_replace(F.lower(text), r"(?U)[\s\x1c-\x1f]+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def approx_top_foods(meals: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent normalized meal descriptions, each meal once.

    Counts are exact and map-side combined: de-duplication groups by
    ``(key, meal_id)`` and counting by key, so a very common description is
    pre-aggregated in every task before its single shuffle.
    """
    keyed = meals.select(description_key(F.col("description")).alias("description"), "meal_id")
    counts = keyed.distinct().groupBy("description").agg(F.count(F.lit(1)).alias("meals"))
    best = counts.orderBy(F.col("meals").desc(), F.col("description")).limit(top)
    w = Window.orderBy(F.col("meals").desc(), F.col("description"))
    return best.select(F.row_number().over(w).alias("rank"), "description", "meals")
