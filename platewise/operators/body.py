"""Body-measurement reports: reminders, as-of weight, moving averages, intake before
a weighing, trend.

Trailing windows are computed by expanding each measurement (or meal day) to
the few probe days it affects and aggregating, instead of a per-subject
window: the work is spread by ``(subject_id, day)`` and probe days without any
data come from a generated calendar.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.adhoc import bulk_update
from platewise.functions.constants import DAILY_TARGETS
from platewise.functions.time import as_date
from platewise.operators.meals import calendar, daily_totals, meals_on_days, subject_universe


def repaired_weights(body_metrics: DataFrame, low: int = 20, high: int = 300) -> DataFrame:
    """``body_metrics`` with weights that are off by a factor of ten corrected.

    A weight from ``low`` up to ``high`` kg is believable.  Others are moved by one
    decimal place where that makes them believable, and stay as they are where not.
    """
    weight = F.col("weight_kg")
    moved = F.round(F.when(weight >= high, weight / 10).otherwise(weight * 10), 2)
    wrong = ((weight >= high) | (weight < low)) & (moved >= low) & (moved < high)
    return bulk_update(body_metrics, wrong, {"weight_kg": moved})


def measurement_reminders(subjects: DataFrame, body_metrics: DataFrame, as_of,
                          overdue_days: int = 7) -> DataFrame:
    """Per subject: last measurement date on or before ``as_of`` and never/overdue/fine."""
    day = as_date(as_of)
    last = body_metrics.filter(F.col("measurement_date") <= F.lit(day)).groupBy("subject_id") \
        .agg(F.max("measurement_date").alias("last_date"))
    out = subjects.select("subject_id").join(last, "subject_id", "left")
    since = F.datediff(F.lit(day), F.col("last_date"))
    status = (F.when(F.col("last_date").isNull(), F.lit("never"))
              .when(since > overdue_days, F.lit("overdue")).otherwise(F.lit("fine")))
    return out.select("subject_id", "last_date", since.cast("int").alias("days_since"),
                      status.alias("status"))


def weights_by_date(body_metrics: DataFrame) -> DataFrame:
    """One weight per subject and date: the row with the largest measurement_id that day."""
    return (body_metrics.filter(F.col("weight_kg").isNotNull())
            .groupBy("subject_id", "measurement_date")
            .agg(F.max_by("weight_kg", "measurement_id").alias("weight_kg")))


def believable_weights(body_metrics: DataFrame, low: int = 20, high: int = 300) -> DataFrame:
    """One weight per subject and date, repaired; those still outside the limits are left out."""
    weight = F.col("weight_kg")
    return weights_by_date(repaired_weights(body_metrics, low, high).filter((weight >= low) & (weight < high)))


def weight_asof(body_metrics: DataFrame, start, end) -> DataFrame:
    """Per subject and probe day: latest weight on or before it, and the weighing before that.

    Each weighing date covers the probe days up to the next weighing date, so
    the as-of lookup is a generated range per date, not a join.
    """
    lo, hi = as_date(start), as_date(end)
    dated = weights_by_date(body_metrics.filter(F.col("measurement_date") <= F.lit(hi)))
    w = Window.partitionBy("subject_id").orderBy("measurement_date")
    dated = (dated.withColumn("prev_date", F.lag("measurement_date").over(w))
             .withColumn("prev_weight_kg", F.lag("weight_kg").over(w))
             .withColumn("next_date", F.lead("measurement_date").over(w)))
    first = F.greatest(F.col("measurement_date"), F.lit(lo))
    last = F.least(F.coalesce(F.date_sub("next_date", 1), F.lit(hi)), F.lit(hi))
    covered = dated.filter(first <= last).select(
        "subject_id", F.explode(F.sequence(first, last)).alias("day"),
        F.col("measurement_date").alias("weight_date"), "weight_kg", "prev_date", "prev_weight_kg")
    return covered


def weight_moving_averages(body_metrics: DataFrame, start, end) -> DataFrame:
    """Trailing 7- and 14-day mean of every weight row, with minimum counts 2 and 3."""
    lo, hi = as_date(start), as_date(end)
    weighed = body_metrics.filter(F.col("weight_kg").isNotNull())
    per_date = (weighed.filter(F.col("measurement_date").between(
        F.lit(lo - dt.timedelta(days=13)), F.lit(hi)))
        .groupBy("subject_id", "measurement_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("weight_kg").alias("s")))
    first = F.greatest(F.col("measurement_date"), F.lit(lo))
    last = F.least(F.date_add("measurement_date", 13), F.lit(hi))
    spread = per_date.filter(first <= last).select(
        "subject_id", "measurement_date", "n", "s",
        F.explode(F.sequence(first, last)).alias("day"))
    recent = F.datediff("day", "measurement_date") <= 6
    sums = spread.groupBy("subject_id", "day").agg(
        F.sum(F.when(recent, F.col("n"))).alias("n7"), F.sum(F.when(recent, F.col("s"))).alias("s7"),
        F.sum("n").alias("n14"), F.sum("s").alias("s14"))
    cal = calendar(weighed.select("subject_id").distinct(), lo, hi)
    out = cal.join(sums, ["subject_id", "day"], "left")
    n7 = F.coalesce(F.col("n7"), F.lit(0))
    n14 = F.coalesce(F.col("n14"), F.lit(0))
    return out.select(
        "subject_id", "day", n7.cast("int").alias("n_7d"),
        F.when(n7 >= 2, F.col("s7").cast("double") / n7).alias("avg_7d"),
        n14.cast("int").alias("n_14d"),
        F.when(n14 >= 3, F.col("s14").cast("double") / n14).alias("avg_14d"))


PRE_WEIGH = ["sodium_mg", "carbs_g", "calories"]


def pre_weigh_intake(meals: DataFrame, subjects: DataFrame, start, end,
                     sodium_target: float = DAILY_TARGETS["sodium_mg"],
                     basis: str = "meal") -> DataFrame:
    """Per subject and probe day: means over the three previous strict days.

    ``basis="meal"`` averages per meal with a value (a per-meal sodium mean
    compared with a daily target, the long-standing default); ``basis="day"``
    averages the day sums over the days with a meal.
    """
    if basis not in ("meal", "day"):
        raise ValueError("basis must be 'meal' or 'day'")
    lo, hi = as_date(start), as_date(end)
    meal_days = meals_on_days(meals, subjects, lo - dt.timedelta(days=3), hi - dt.timedelta(days=1),
                              strict=True, columns=PRE_WEIGH)
    counts = ([F.count(c).alias(f"n_{c}") for c in PRE_WEIGH] if basis == "meal"
              else [F.lit(1).alias(f"n_{c}") for c in PRE_WEIGH])
    daily = daily_totals(meal_days, PRE_WEIGH, extra_aggs=counts)
    first = F.greatest(F.date_add("day", 1), F.lit(lo))
    last = F.least(F.date_add("day", 3), F.lit(hi))
    spread = daily.filter(first <= last).select(
        "subject_id", *PRE_WEIGH, *[f"n_{c}" for c in PRE_WEIGH],
        F.explode(F.sequence(first, last)).alias("probe"))
    sums = spread.groupBy("subject_id", F.col("probe").alias("day")).agg(
        *[F.sum(c).alias(c) for c in PRE_WEIGH], *[F.sum(f"n_{c}").alias(f"n_{c}") for c in PRE_WEIGH])
    cal = calendar(subject_universe(subjects, meals), lo, hi)
    out = cal.join(sums, ["subject_id", "day"], "left")

    def mean(c):
        n = F.coalesce(F.col(f"n_{c}"), F.lit(0))
        return F.when(n > 0, F.col(c).cast("double") / n).otherwise(F.lit(0.0))

    out = out.select("subject_id", "day", mean("sodium_mg").alias("mean_sodium_mg"),
                     mean("carbs_g").alias("mean_carbs_g"), mean("calories").alias("mean_kcal"))
    return out.withColumn("sodium_above", F.col("mean_sodium_mg") > F.lit(sodium_target))


def weight_context(body_metrics: DataFrame, meals: DataFrame, subjects: DataFrame,
                   start, end) -> DataFrame:
    """As-of weight, moving averages and recent intake, all hung on the requested day."""
    asof = weight_asof(body_metrics, start, end)
    avgs = weight_moving_averages(body_metrics, start, end).select(
        "subject_id", "day", "avg_7d", "avg_14d")
    intake = pre_weigh_intake(meals, subjects, start, end)
    return (asof.join(avgs, ["subject_id", "day"], "left")
            .join(intake, ["subject_id", "day"], "left")
            .select("subject_id", "day", "weight_date", "weight_kg", "prev_date", "prev_weight_kg",
                    "avg_7d", "avg_14d", "mean_sodium_mg", "mean_carbs_g", "mean_kcal",
                    "sodium_above"))


def weight_trend(body_metrics: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Least-squares weight slope (kg per week) per subject over the last ``days`` days.

    Sums of x, y, xy and x^2 are aggregated per date and then per subject, with
    x in days from ``as_of`` to keep the sums small.
    """
    hi = as_date(as_of)
    lo = hi - dt.timedelta(days=days - 1)
    rows = body_metrics.filter(F.col("weight_kg").isNotNull()
                               & F.col("measurement_date").between(F.lit(lo), F.lit(hi)))
    per_date = rows.groupBy("subject_id", "measurement_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("weight_kg").cast("double")).alias("sy"))
    per_date = per_date.withColumn("x", F.datediff("measurement_date", F.lit(hi)).cast("double"))
    agg = per_date.groupBy("subject_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("dates"),
        F.sum(F.col("n") * F.col("x")).alias("sx"), F.sum("sy").alias("sy"),
        F.sum(F.col("x") * F.col("sy")).alias("sxy"),
        F.sum(F.col("n") * F.col("x") * F.col("x")).alias("sxx"),
        F.min("measurement_date").alias("first_date"), F.max("measurement_date").alias("last_date"),
        F.min_by(F.col("sy") / F.col("n"), "measurement_date").alias("first_kg"),
        F.max_by(F.col("sy") / F.col("n"), "measurement_date").alias("last_kg"))
    slope = ((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"))
             / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")))
    return agg.filter(F.col("dates") >= 2).select(
        "subject_id", F.col("n").cast("int").alias("n"), "first_date", "last_date", "first_kg",
        "last_kg", (slope * 7).alias("slope_kg_per_week"))


def weight_trend_population(body_metrics: DataFrame, first_week_end, last_week_end,
                            days: int = 28, band: float = 0.1) -> DataFrame:
    """Per week (ending on the given Sundays): subjects whose least-squares weight slope over
    the trailing ``days`` days is above ``band`` kg/week (gaining), below ``-band`` (losing)
    or in between (stable), with the mean slope.

    Slopes are classified after rounding to 6 decimals, so a slope exactly on
    the band does not depend on floating-point noise.  Each weighing date is
    expanded to the few week ends whose window covers it, then sums are
    aggregated per subject and week end, so no task holds a subject's whole
    history.
    """
    lo, hi = as_date(first_week_end), as_date(last_week_end)
    rows = body_metrics.filter(F.col("weight_kg").isNotNull() & F.col("measurement_date").between(
        F.lit(lo - dt.timedelta(days=days - 1)), F.lit(hi)))
    per_date = rows.groupBy("subject_id", "measurement_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("weight_kg").cast("double")).alias("sy"))
    next_sunday = F.date_add(F.trunc("measurement_date", "week"), 6)
    first = F.greatest(next_sunday, F.lit(lo))
    last = F.least(F.date_add("measurement_date", days - 1), F.lit(hi))
    spread = per_date.filter(first <= last).select(
        "subject_id", "measurement_date", "n", "sy",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    spread = spread.withColumn("x", F.datediff("measurement_date", "week_end").cast("double"))
    sums = spread.groupBy("subject_id", "week_end").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("dates"),
        F.sum(F.col("n") * F.col("x")).alias("sx"), F.sum("sy").alias("sy"),
        F.sum(F.col("x") * F.col("sy")).alias("sxy"),
        F.sum(F.col("n") * F.col("x") * F.col("x")).alias("sxx"))
    slope = 7 * ((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"))
                 / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")))
    trends = sums.filter(F.col("dates") >= 2).withColumn("slope", slope) \
        .withColumn("rounded", F.round("slope", 6))
    return trends.groupBy("week_end").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count_if(F.col("rounded") > band).alias("gaining"),
        F.count_if(F.col("rounded") < -band).alias("losing"),
        F.count_if(F.col("rounded").between(-band, band)).alias("stable"),
        F.avg("slope").alias("mean_slope_kg_per_week"))


def intake_before(weighings: DataFrame, meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """``subject_id, day, sodium, carbs`` for weighings with both in the three days before.

    Means per meal with a value, like those of :func:`pre_weigh_intake`, but only for the
    given ``subject_id, day``.
    """
    columns = {"sodium_mg": "sodium", "carbs_g": "carbs"}
    daily = daily_totals(meals_on_days(meals, subjects, strict=True, columns=list(columns)), list(columns),
                         extra_aggs=[F.count(c).alias(f"n_{c}") for c in columns])
    spread = daily.select("subject_id", *columns, *[f"n_{c}" for c in columns], F.explode(
        F.sequence(F.date_add("day", 1), F.date_add("day", 3))).alias("day"))
    sums = spread.join(weighings, ["subject_id", "day"], "left_semi").groupBy("subject_id", "day").agg(
        *[F.sum(c).cast("double").alias(c) for c in columns], *[F.sum(f"n_{c}").alias(f"n_{c}") for c in columns])
    return sums.filter(" AND ".join(f"n_{c} > 0" for c in columns)).select(
        "subject_id", "day", *[(F.col(c) / F.col(f"n_{c}")).alias(name) for c, name in columns.items()])


def weight_changes(body_metrics: DataFrame, meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Each change between two weighings, with the changes of sodium and carbs eaten before them."""
    order = Window.partitionBy("subject_id").orderBy("measurement_date")
    weighed = weights_by_date(repaired_weights(body_metrics)).select(
        "subject_id", F.col("measurement_date").alias("day"), "weight_kg",
        F.lag("measurement_date").over(order).alias("previous_day"),
        F.lag("weight_kg").over(order).alias("previous_kg"))
    intake = intake_before(weighed.select("subject_id", "day"), meals, subjects)
    before = intake.select("subject_id", F.col("day").alias("previous_day"), F.col("sodium").alias("sodium_before"),
                           F.col("carbs").alias("carbs_before"))
    return weighed.join(intake, ["subject_id", "day"]).join(before, ["subject_id", "previous_day"]).select(
        "subject_id", "day", "previous_day",
        (F.col("weight_kg") - F.col("previous_kg")).cast("decimal(6,2)").alias("change_kg"),
        (F.col("sodium") - F.col("sodium_before")).alias("sodium_change"),
        (F.col("carbs") - F.col("carbs_before")).alias("carbs_change"))


def split_by_water(changes: DataFrame) -> DataFrame:
    """Split ``change_kg`` into what goes with salt and carbs, probably water, and the rest.

    A least-squares fit over all rows gives the change per day, per mg of sodium and per g
    of carbs (``a``, ``b``, ``c``).  Only its sums leave the executors.  If they don't
    determine the three numbers, these and both parts are null.
    """
    causes = [F.datediff("day", "previous_day").cast("double"), F.col("sodium_change"), F.col("carbs_change")]
    sums = changes.agg(*[F.sum(x * y) for x in causes for y in [*causes, F.col("change_kg").cast("double")]]).first()
    moments = np.array([np.nan if v is None else v for v in sums], float).reshape(3, 4)
    size = np.sqrt(np.diagonal(moments))
    fit = [None] * 3
    if (size > 0).all() and np.linalg.matrix_rank(moments[:, :3] / np.outer(size, size), tol=1e-9) == 3:
        fit = (np.linalg.solve(moments[:, :3] / np.outer(size, size), moments[:, 3] / size) / size).tolist()
    a, b, c = (F.lit(v).cast("double") for v in fit)
    water = b * F.col("sodium_change") + c * F.col("carbs_change")
    return changes.select("*", water.alias("water_kg"), (F.col("change_kg").cast("double") - water).alias("other_kg"),
                          a.alias("a"), b.alias("b"), c.alias("c"))
