"""The shared meal base: subject zones, local days and one row per meal.

A meal belongs to two local days:

* its **effective day**, the local date of ``coalesce(meal_time, logged_at)``,
  so an untimed meal counts on the day it was logged;
* its **strict day**, the local date of ``meal_time``; untimed meals have none.

Local dates use the subject's ``time_zone`` (Europe/Lisbon when unset or when
the subject is unknown).  Repeated meal rows are exact copies and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.time import between_instants, local_date, zone_or_default
from platewise.sources.schemas import MEALS


def subject_zones(subjects: DataFrame) -> DataFrame:
    """``(_zone_subject, _zone_name)`` lookup."""
    return subjects.select(
        F.col("subject_id").alias("_zone_subject"), F.col("time_zone").alias("_zone_name"))


def with_zone(df: DataFrame, subjects: DataFrame, subject_col: str = "subject_id",
              out: str = "zone") -> DataFrame:
    """Add the subject's time zone name as ``out`` (default zone when unset or unknown)."""
    zones = subject_zones(subjects)
    joined = df.join(zones, df[subject_col] == zones["_zone_subject"], "left")
    return (joined.withColumn(out, zone_or_default(F.col("_zone_name")))
            .drop("_zone_subject", "_zone_name"))


def effective_instant():
    return F.coalesce(F.col("meal_time"), F.col("logged_at"))


def with_meal_days(meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add ``zone``, ``effective_day`` and ``strict_day``."""
    df = with_zone(meals, subjects)
    return (df.withColumn("effective_day", local_date(effective_instant(), F.col("zone")))
            .withColumn("strict_day", local_date(F.col("meal_time"), F.col("zone"))))


def effective_window(meals: DataFrame, start, end) -> DataFrame:
    """Coarse instant filter (pushed to Parquet) keeping every meal whose effective day may be in range."""
    mt = F.col("meal_time")
    return meals.filter(between_instants(mt, start, end)
                        | (mt.isNull() & between_instants(F.col("logged_at"), start, end)))


def strict_window(meals: DataFrame, start, end) -> DataFrame:
    """Coarse instant filter (pushed to Parquet) keeping every meal whose strict day may be in range."""
    return meals.filter(between_instants(F.col("meal_time"), start, end))


def meals_on_days(meals: DataFrame, subjects: DataFrame, start=None, end=None,
                  strict: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Meal rows with ``day`` (strict or effective) in [start, end], not yet de-duplicated.

    ``columns`` prunes the meal columns carried along (ids and times are always kept).
    """
    keep = ["meal_id", "subject_id", "logged_at", "meal_time"]
    if columns is not None:
        meals = meals.select(*keep, *[c for c in columns if c not in keep])
    if start is not None and end is not None:
        meals = strict_window(meals, start, end) if strict else effective_window(meals, start, end)
    elif strict:
        meals = meals.filter(F.col("meal_time").isNotNull())
    df = with_zone(meals, subjects)
    instant = F.col("meal_time") if strict else effective_instant()
    df = df.withColumn("day", local_date(instant, F.col("zone")))
    if start is not None and end is not None:
        df = df.filter(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return df


def distinct_meals(meals: DataFrame) -> DataFrame:
    """One row per ``meal_id`` (repeated rows are exact copies)."""
    return meals.dropDuplicates(["meal_id"])


def distinct_meals_on_days(meal_days: DataFrame) -> DataFrame:
    """One row per meal of a ``day``-keyed frame.

    Copies of a meal share subject and day.  Shuffling on the meal's id as well spreads
    a busy subject's day over all tasks.
    """
    return meal_days.dropDuplicates(["subject_id", "day", "meal_id"])


def normalize_meals(meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Every meal once, all stored columns unchanged, plus effective and strict local day."""
    df = with_meal_days(distinct_meals(meals), subjects)
    return df.select(*MEALS.fieldNames(), "effective_day", "strict_day")


def subject_universe(*frames: DataFrame) -> DataFrame:
    """Distinct ``subject_id`` over several tables (partial aggregation on each side)."""
    ids = None
    for frame in frames:
        part = frame.select("subject_id").distinct()
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def daily_totals(meal_days: DataFrame, columns: Sequence[str],
                 on_plan: bool = False, extra_aggs: Sequence = (),
                 extra_columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``(subject_id, day)``: ``meals`` and the sum of each column.

    Meals are shuffled on ``(subject_id, day, meal_id)`` to remove copies, so a busy
    subject's day is spread over all tasks; only partial sums then meet per day.
    """
    cols = list(columns)
    carry = cols + (["is_on_plan"] if on_plan else [])
    if extra_columns is None:
        extra_columns = ["meal_time"] if extra_aggs else []
    extra_cols = [c for c in extra_columns if c not in carry]
    once = (meal_days.select("subject_id", "day", "meal_id", *carry, *extra_cols)
            .groupBy("subject_id", "day", "meal_id")
            .agg(*[F.first(c).alias(c) for c in carry + extra_cols]))
    aggs = [F.count(F.lit(1)).alias("meals")] + [F.sum(c).alias(c) for c in cols]
    if on_plan:
        aggs.append(F.count_if(F.col("is_on_plan")).alias("meals_on_plan"))
    aggs += list(extra_aggs)
    return once.groupBy("subject_id", "day").agg(*aggs)


def calendar(subject_ids: DataFrame, start, end) -> DataFrame:
    """Every subject crossed with every day in [start, end] (generated, not joined)."""
    return subject_ids.select(
        "subject_id",
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
