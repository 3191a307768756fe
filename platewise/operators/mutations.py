"""Changing stored tables: day-summary upsert and rebuild, drift detection, cascading purge.

Stored Parquet is never updated in place.  Each change is a full outer (or
anti) join of the stored rows with the new values, and the jobs write the
result as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.constants import SUMMARY_TARGET_DEFAULTS
from platewise.functions.time import as_date
from platewise.operators.meals import daily_totals, meals_on_days
from platewise.operators.nutrition import MACROS, SUMMARY_NUTRIENTS, latest_day_notes, summary_values
from platewise.sources.schemas import DAILY_SUMMARIES

# Columns the upsert refreshes on a day that is already stored.
UPSERT_REFRESHED = ["total_calories", "total_protein_g", "adherence_pct", "trained",
                    "water_estimate_ml"]
# Columns a rebuild keeps from the stored row.
REBUILD_KEPT = ["summary_id", "created_at", "target_calories", "target_protein_g",
                "target_carbs_g", "target_fat_g", "report_text", "feedback_text"]
COMPUTED = ([f"total_{c}" for c in MACROS]
            + [c for c in SUMMARY_NUTRIENTS if c not in MACROS]
            + ["meals_on_plan", "meals_total", "adherence_pct", "trained", "workout_notes",
               "water_estimate_ml"])

OUTPUT_TYPES = {name: f.dataType.simpleString() for name, f in
                ((f.name, f) for f in DAILY_SUMMARIES.fields)}
for _c in [f"total_{c}" for c in MACROS] + [c for c in SUMMARY_NUTRIENTS if c not in MACROS]:
    OUTPUT_TYPES[_c] = "decimal(17,2)"
SUMMARY_OUTPUT = DAILY_SUMMARIES.fieldNames()


def refreshed_days(meals: DataFrame, day_notes: DataFrame, subjects: DataFrame) -> DataFrame:
    """New day-summary values for every day with a meal (effective day) or a day note."""
    days = meals_on_days(meals, subjects, columns=SUMMARY_NUTRIENTS + ["is_on_plan"])
    totals = daily_totals(days, SUMMARY_NUTRIENTS, on_plan=True,
                          extra_aggs=[F.max("logged_at").alias("last_logged")],
                          extra_columns=["logged_at"])
    return _day_values(totals.join(latest_day_notes(day_notes), ["subject_id", "day"], "full_outer"))


def _day_values(both: DataFrame) -> DataFrame:
    """Summary values from day totals joined with the day's ``note``; either may be missing."""
    return both.select(
        "subject_id", "day", *summary_values(both),
        F.col("note.trained").alias("trained"), F.col("note.workout_notes").alias("workout_notes"),
        F.col("note.water_estimate_ml").alias("water_estimate_ml"),
        F.greatest(F.col("last_logged"), F.col("note.noted_at")).alias("arrived_at"))


def new_summary_id(subject_id, day):
    """Stable id of a summary created for a day that had none."""
    return F.lit(1 << 62) + F.pmod(F.xxhash64(subject_id, day), F.lit(1 << 62))


def _merge(stored: DataFrame, fresh: DataFrame, refreshed: list[str]) -> DataFrame:
    s = stored.withColumnRenamed("summary_date", "day").select(
        *[F.col(c).alias(f"s_{c}") if c not in ("subject_id", "day") else F.col(c)
          for c in stored.withColumnRenamed("summary_date", "day").columns],
        F.lit(True).alias("_stored"))
    n = fresh.select(*[F.col(c).alias(f"n_{c}") if c not in ("subject_id", "day") else F.col(c)
                       for c in fresh.columns], F.lit(True).alias("_fresh"))
    m = s.join(n, ["subject_id", "day"], "full_outer")
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    is_fresh = F.coalesce(F.col("_fresh"), F.lit(False))
    cols = []
    for name in SUMMARY_OUTPUT:
        out_type = OUTPUT_TYPES[name]
        if name == "subject_id":
            cols.append(F.col("subject_id"))
            continue
        if name == "summary_date":
            cols.append(F.col("day").alias("summary_date"))
            continue
        stored_v = F.col(f"s_{name}").cast(out_type)
        if name in COMPUTED:
            new_v = F.col(f"n_{name}").cast(out_type)
        elif name in SUMMARY_TARGET_DEFAULTS:
            new_v = F.lit(SUMMARY_TARGET_DEFAULTS[name]).cast(out_type)
        elif name == "summary_id":
            new_v = new_summary_id(F.col("subject_id"), F.col("day"))
        elif name == "created_at":
            new_v = F.col("n_arrived_at")
        else:
            new_v = F.lit(None).cast(out_type)
        value = (F.when(~is_stored, new_v)
                 .when(is_fresh & F.lit(name in refreshed), new_v)
                 .otherwise(stored_v))
        cols.append(value.alias(name))
    return m.select(*cols)


def upsert_daily_summary(daily_summaries: DataFrame, meals: DataFrame, day_notes: DataFrame,
                         subjects: DataFrame) -> DataFrame:
    """Merge recomputed days into the stored summaries; a stored day refreshes only calories,
    protein, adherence, trained and water (even to NULL); new days get every new value."""
    return _merge(daily_summaries, refreshed_days(meals, day_notes, subjects), UPSERT_REFRESHED)


def rebuild_daily_summaries(daily_summaries: DataFrame, meals: DataFrame, day_notes: DataFrame,
                            subjects: DataFrame) -> DataFrame:
    """Like the upsert, but a refreshed stored day takes every computed column."""
    return _merge(daily_summaries, refreshed_days(meals, day_notes, subjects), COMPUTED)


def refresh_summaries(daily_summaries: DataFrame, days: DataFrame, totals: DataFrame,
                      day_notes: DataFrame) -> DataFrame:
    """Stored summaries with every computed column of the given ``days(subject_id, day)`` renewed.

    ``totals`` are those of ``days`` that have meals; a stored day without any gets zeros.  A day
    that was not stored gets a summary if it has a meal or a note.  Other days stay as stored.
    """
    key = ["subject_id", "day"]
    known = daily_summaries.select("subject_id", F.col("summary_date").alias("day"), F.lit(True).alias("known"))
    both = (days.join(totals, key, "left").join(latest_day_notes(day_notes), key, "left").join(known, key, "left")
            .filter("known OR meals IS NOT NULL OR note IS NOT NULL"))
    return _merge(daily_summaries, _day_values(both), COMPUTED)


DRIFT_CHECKED = ["total_calories", "total_protein_g", "total_carbs_g", "total_fat_g",
                 "total_fiber_g", "meals_total", "meals_on_plan"]


def summary_drift(daily_summaries: DataFrame, meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Stored summaries whose totals or counts no longer match their meals."""
    nutrients = MACROS + ["is_on_plan"]
    days = meals_on_days(meals, subjects, columns=nutrients)
    totals = daily_totals(days, MACROS, on_plan=True)
    stored = daily_summaries.withColumnRenamed("summary_date", "day")
    m = stored.join(totals.select("subject_id", "day", *[F.col(c).alias(f"c_{c}") for c in MACROS],
                                  F.col("meals").alias("c_meals"),
                                  F.col("meals_on_plan").alias("c_on_plan")),
                    ["subject_id", "day"], "left")
    current = {f"total_{c}": F.coalesce(F.col(f"c_{c}"), F.lit(0)) for c in MACROS}
    current["meals_total"] = F.coalesce(F.col("c_meals"), F.lit(0))
    current["meals_on_plan"] = F.coalesce(F.col("c_on_plan"), F.lit(0))
    drifted = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(current[c]), F.lit(c)) for c in DRIFT_CHECKED]))
    return m.select("subject_id", F.col("day").alias("summary_date"), drifted.alias("drifted"),
                    F.col("total_calories").alias("stored_calories"),
                    current["total_calories"].cast("decimal(17,2)").alias("current_calories")) \
        .filter(F.size("drifted") > 0)


def purge_workouts(workouts: DataFrame, workout_sets: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Sessions dated on or after ``cutoff`` and their sets (sets of deleted or unknown
    sessions go too, as with a cascading delete)."""
    kept = workouts.filter(F.col("workout_date") >= F.lit(as_date(cutoff)))
    sets = workout_sets.join(kept.select("workout_id"), "workout_id", "left_semi")
    return kept, sets.select(*workout_sets.columns)
