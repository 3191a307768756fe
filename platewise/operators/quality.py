"""Checks of stored tables against their declared constraints, and a row inventory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# First column (row id) of each checked table.
ROW_ID = {
    "subjects": "subject_id", "exercises": "exercise_id", "meals": "meal_id",
    "day_notes": "note_id", "daily_summaries": "summary_id", "body_metrics": "measurement_id",
    "workouts": "workout_id", "workout_sets": "set_id", "training_plans": "plan_id",
}

# Declared maximum lengths (characters) of text columns, per table.
TEXT_LIMITS = {
    "exercises": {"name": 150, "muscle_group": 100, "equipment": 100, "movement_pattern": 100,
                  "difficulty": 20},
    "workout_sets": {"exercise_name": 150, "alternative_for": 150},
    "workouts": {"workout_type": 100, "location": 100, "split_day": 20},
    "meals": {"meal_type": 50, "cooking_state": 20, "portion_basis": 20},
    "training_plans": {"split_type": 50},
    "body_metrics": {"bmi_class": 50, "metabolic_risk": 50, "body_fat_class": 50, "amc_class": 50},
}

# Ids that must exist in another table: reason, id column and that table.
PARENTS = {name: [("unknown_subject", "subject_id", "subjects")] for name in (
    "meals", "day_notes", "daily_summaries", "body_metrics", "workouts", "training_plans")}
PARENTS["workout_sets"] = [("unknown_workout", "workout_id", "workouts"),
                           ("unknown_exercise", "exercise_id", "exercises")]
# Ids that may be missing.
OPTIONAL = {"exercise_id"}


def shared_days(daily_summaries: DataFrame) -> DataFrame:
    """``subject_id, summary_date`` of days that have several summaries."""
    day = ["subject_id", "summary_date"]
    return daily_summaries.groupBy(*day).agg(
        F.min("summary_id").alias("low"), F.max("summary_id").alias("high")).filter("low != high").select(*day)


def checked_rows(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Every row of a table with its ``reasons`` for not passing, its ``copies`` and ``state``.

    All reasons come from one scan of the whole rows, joined with the ids they refer to.
    ``state`` is ``clean``, ``faulty``, or ``repeated`` where other rows have the same id;
    :func:`settled_copies` decides about these.
    """
    df = tables[name]
    columns, row_id = df.columns, ROW_ID[name]
    reasons = [F.when(reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in
                                                  TEXT_LIMITS.get(name, {}).items()], F.lit(False)), "too_long")]
    lookups = [(reason, [column], tables[other].select(column).distinct(), False)
               for reason, column, other in PARENTS.get(name, [])]
    if name == "daily_summaries":
        lookups.append(("duplicate_day", ["subject_id", "summary_date"], shared_days(df), True))
    lookups.append(("duplicate_id", [row_id], df.groupBy(row_id).count().filter("count > 1").select(row_id), True))
    for reason, keys, ids, is_fault in lookups:
        ids = ids.select(*[F.col(k).alias(f"{reason}_{k}") for k in keys], F.lit(True).alias(reason))
        null_safe = reason == "duplicate_id"
        df = df.join(ids, reduce(lambda a, b: a & b, [
            F.col(k).eqNullSafe(F.col(f"{reason}_{k}")) if null_safe else F.col(k) == F.col(f"{reason}_{k}")
            for k in keys]), "left")
        fault = F.col(reason).isNotNull() if is_fault else F.col(reason).isNull()
        if keys[0] in OPTIONAL:
            fault &= F.col(keys[0]).isNotNull()
        reasons.append(F.when(fault, reason))
    found = F.array_compact(F.array(*reasons))
    state = (F.when(F.array_contains("reasons", "duplicate_id"), "repeated")
             .when(F.size("reasons") > 0, "faulty").otherwise("clean"))
    return df.select(*columns, found.alias("reasons"), F.lit(1).cast("long").alias("copies")).withColumn("state", state)


def settled_copies(name: str, repeated: DataFrame) -> DataFrame:
    """Rows with repeated ids as ``clean`` or ``faulty`` ones.

    Of a row stored several times one copy passes, unless it has another fault.  Different
    rows with the same id don't pass.  Equal faulty rows are one with their number in ``copies``.
    """
    row_id = ROW_ID[name]
    columns = [c for c in repeated.columns if c not in ("copies", "state")]
    rows = repeated.groupBy(*columns).agg(F.sum("copies").alias("copies"))
    versions = rows.groupBy(F.col(row_id).alias("same_id")).agg(F.count(F.lit(1)).alias("versions"))
    passes = F.when((F.col("versions") == 1) & (F.size("reasons") == 1), 1).otherwise(0)
    split = F.array(F.struct(passes.cast("long").alias("copies"), F.lit("clean").alias("state")),
                    F.struct((F.col("copies") - passes).alias("copies"), F.lit("faulty").alias("state")))
    return rows.join(versions, F.col(row_id).eqNullSafe(F.col("same_id"))).select(
        *columns, F.inline(split)).filter("copies > 0")


def listed_faults(name: str, checked: DataFrame) -> DataFrame:
    """``table_name, row_id, reason`` for every row with a fault, once for each reason."""
    return checked.filter("state != 'clean'").select(
        F.lit(name).alias("table_name"), F.col(ROW_ID[name]).cast("long").alias("row_id"),
        F.explode("reasons").alias("reason")).distinct()


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows (copies included) and distinct values of its first column."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct(F.col(df.columns[0])).alias("distinct_ids"))
             .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
