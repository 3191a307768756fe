"""Meal calls applied in one order: a correction reaches a meal only once it exists.

Stored meals exist from the start, added ones from the first accepted call that adds
them.  Corrections after that are folded per meal, so no subject's calls have to be
replayed one by one in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.time import local_date
from platewise.operators.ingest import classify_patches, with_patches
from platewise.operators.meals import (
    daily_totals,
    distinct_meals,
    effective_instant,
    meals_on_days,
    with_zone,
)
from platewise.operators.nutrition import SUMMARY_NUTRIENTS
from platewise.sources.schemas import MEALS

DAY = ["subject_id", "day"]


def first_adds(classified: DataFrame) -> DataFrame:
    """New meals, each from the first accepted call that adds it, with ``added_at`` of that call."""
    order = F.struct("seq", "change_id")
    first = classified.filter(F.size("reasons") == 0).groupBy("meal_id").agg(
        F.min_by(F.struct(*MEALS.fieldNames(), order.alias("added_at")), order).alias("meal"))
    return first.select("meal.*")


def patches_in_order(changes: DataFrame, meals: DataFrame, added: DataFrame, subjects: DataFrame) -> DataFrame:
    """Classified patches of stored and added meals; one that precedes its meal finds none."""
    columns = ["meal_id", "subject_id"]
    patches = classify_patches(changes, meals.select(*columns).unionByName(added.select(*columns)), subjects)
    early = F.col("added_at") > F.struct("seq", "change_id")
    return (patches.join(added.select("meal_id", "added_at"), "meal_id", "left")
            .withColumn("outcome", F.when(early & (F.col("outcome") != "empty"), "not_found")
                        .otherwise(F.col("outcome"))).drop("added_at"))


def rejected_calls(adds: DataFrame, patches: DataFrame) -> DataFrame:
    """Additions and corrections with values that no meal can hold, and why."""
    columns = ["change_id", "meal_id", "subject_id", "time_text", "description"]
    wrong = patches.filter(F.col("outcome") == "rejected")
    return adds.filter(F.size("reasons") > 0).select(*columns, F.lit("add").alias("op"), "reasons").unionByName(
        wrong.select(*columns, "op", F.array_compact(F.array(
            F.when(~F.col("time_readable"), "unreadable_time"),
            F.when(~F.col("numbers_fit"), "number_too_large"))).alias("reasons")))


def final_meals(meals: DataFrame, added: DataFrame, folded: DataFrame) -> DataFrame:
    """Stored and added meals, each once, as the corrections leave them."""
    return with_patches(distinct_meals(meals).unionByName(added.drop("added_at")), folded)


def _days_of(meals: DataFrame, ids: DataFrame, subjects: DataFrame) -> DataFrame:
    some = with_zone(meals.select("meal_id", "subject_id", "meal_time", "logged_at").join(
        ids, "meal_id", "left_semi"), subjects)
    return some.select("subject_id", local_date(effective_instant(), F.col("zone")).alias("day"))


def touched_days(meals: DataFrame, final: DataFrame, added: DataFrame, folded: DataFrame,
                 subjects: DataFrame) -> DataFrame:
    """``subject_id, day`` on which an added or corrected meal was stored or is now."""
    corrected = folded.select("meal_id")
    changed = corrected.unionByName(added.select("meal_id"))
    return _days_of(meals, corrected, subjects).unionByName(_days_of(final, changed, subjects)).distinct()


def totals_on(days: DataFrame, meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Totals of the given days that have meals; only meals between the first and last are read."""
    first, last = days.agg(F.min("day"), F.max("day")).first()
    some = meals_on_days(meals, subjects, first, last, columns=[*SUMMARY_NUTRIENTS, "is_on_plan"])
    return daily_totals(some.join(days, DAY, "left_semi"), SUMMARY_NUTRIENTS, on_plan=True,
                        extra_aggs=[F.max("logged_at").alias("last_logged")], extra_columns=["logged_at"])


def before_and_after(days: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Meals, calories and protein of each day in two tables of day totals; 0 where one lacks it."""
    types = {"meals": "long", "calories": "decimal(17,2)", "protein_g": "decimal(16,2)"}
    joined = days
    for totals, when in ((before, "before"), (after, "after")):
        joined = joined.join(totals.select(*DAY, *(F.col(c).alias(f"{c}_{when}") for c in types)), DAY, "left")
    return joined.select(*DAY, *(F.coalesce(f"{c}_{when}", F.lit(0)).cast(kind).alias(f"{c}_{when}")
                                 for c, kind in types.items() for when in ("before", "after")))
