"""Nutrition reports over the meal log, for every subject at once.

Each report is one Spark plan: a pushed-down scan, the subject zone lookup,
one shuffle on ``(subject_id, day)`` for the daily aggregate, and small joins
or generated calendars after it.  No report reads the clock; dates are
arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.constants import (
    ALERT_NUTRIENTS, ABOVE_TARGET_ALERTS, DAILY_TARGETS, FEW_MEALS, LOW_CALORIE_FLOOR,
    PROTEIN_LARGE_MEAL_G, PROTEIN_MEAL_MIN_G, SHORT_WINDOW_HOURS)
from platewise.functions.numeric import pct_of
from platewise.functions.time import as_date, hours_between, wall_clock, week_start
from platewise.functions.windows import row_number_within
from platewise.operators.meals import (
    calendar, daily_totals, distinct_meals, distinct_meals_on_days, meals_on_days, subject_universe)

MACROS = ["calories", "protein_g", "carbs_g", "fat_g", "fiber_g"]
MICROS_NO_SODIUM = ["calcium_mg", "iron_mg", "magnesium_mg", "potassium_mg", "vitamin_c_mg",
                    "vitamin_d_mcg", "vitamin_b12_mcg", "zinc_mg"]
SUMMARY_NUTRIENTS = MACROS + MICROS_NO_SODIUM
SUMMARY_MICRO_ORDER = ["calcium_mg", "iron_mg", "magnesium_mg", "potassium_mg", "vitamin_c_mg",
                       "vitamin_d_mcg", "vitamin_b12_mcg", "zinc_mg"]
MICRONUTRIENT_REPORT = ["fiber_g", "calcium_mg", "iron_mg", "magnesium_mg", "potassium_mg",
                        "sodium_mg", "vitamin_c_mg", "vitamin_d_mcg", "vitamin_b12_mcg", "zinc_mg"]


def _filled(col: str):
    return F.coalesce(F.col(col), F.lit(0))


def daily_macros(meals: DataFrame, subjects: DataFrame, start, end,
                 targets: dict | None = None) -> DataFrame:
    """Calories and macros per subject and effective day, with percent of target; empty days are zeros.

    ``targets`` overrides entries of the default daily targets by column name.
    """
    targets = {**DAILY_TARGETS, **(targets or {})}
    days = meals_on_days(meals, subjects, start, end, columns=MACROS)
    totals = daily_totals(days, MACROS)
    cal = calendar(subject_universe(subjects, meals), start, end)
    out = cal.join(totals, ["subject_id", "day"], "left")
    cols = [F.coalesce(F.col("meals"), F.lit(0)).cast("long").alias("meals")]
    cols += [_filled(c).alias(c) for c in MACROS]
    out = out.select("subject_id", "day", *cols)
    names = {"calories": "pct_calories", "protein_g": "pct_protein", "carbs_g": "pct_carbs",
             "fat_g": "pct_fat", "fiber_g": "pct_fiber"}
    for c in MACROS:
        out = out.withColumn(names[c], pct_of(F.col(c), targets[c]))
    return out


def daily_nutrition(meals: DataFrame, subjects: DataFrame, start, end,
                    targets: dict | None = None) -> DataFrame:
    """Macro and micronutrient day totals (no sodium or fiber) with on-plan counts."""
    targets = {**DAILY_TARGETS, **(targets or {})}
    nutrients = ["calories", "protein_g", "carbs_g", "fat_g"] + MICROS_NO_SODIUM
    days = meals_on_days(meals, subjects, start, end, columns=nutrients + ["is_on_plan"])
    totals = daily_totals(days, nutrients, on_plan=True)
    cal = calendar(subject_universe(subjects, meals), start, end)
    out = cal.join(totals, ["subject_id", "day"], "left").select(
        "subject_id", "day", *[_filled(c).alias(c) for c in nutrients],
        F.coalesce(F.col("meals"), F.lit(0)).cast("long").alias("meals_total"),
        F.coalesce(F.col("meals_on_plan"), F.lit(0)).cast("long").alias("meals_on_plan"))
    for c, name in [("calories", "pct_calories"), ("protein_g", "pct_protein"),
                    ("carbs_g", "pct_carbs"), ("fat_g", "pct_fat")]:
        out = out.withColumn(name, pct_of(F.col(c), targets[c]))
    return out.select("subject_id", "day", *nutrients, "pct_calories", "pct_protein",
                      "pct_carbs", "pct_fat", "meals_total", "meals_on_plan")


def latest_day_notes(day_notes: DataFrame) -> DataFrame:
    """Per ``(subject_id, day)`` the note with the latest ``noted_at``, then largest ``note_id``."""
    return day_notes.groupBy("subject_id", "day").agg(
        F.max_by(F.struct("trained", "workout_notes", "water_estimate_ml", "noted_at"),
                 F.struct("noted_at", "note_id")).alias("note"))


def summary_values(totals: DataFrame) -> list:
    """Day-summary value columns from a ``daily_totals`` frame (sums may be null)."""
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(17,2)").alias(
        f"total_{c}" if c in MACROS else c) for c in SUMMARY_NUTRIENTS]
    total = F.coalesce(F.col("meals"), F.lit(0))
    on_plan = F.coalesce(F.col("meals_on_plan"), F.lit(0))
    cols += [on_plan.cast("int").alias("meals_on_plan"), total.cast("int").alias("meals_total"),
             F.floor(on_plan * 100 / F.greatest(total, F.lit(1))).cast("int").alias("adherence_pct")]
    return cols


SUMMARY_COLUMNS = (["subject_id", "summary_date"]
                   + [f"total_{c}" for c in MACROS] + SUMMARY_MICRO_ORDER
                   + ["meals_on_plan", "meals_total", "adherence_pct", "trained", "workout_notes",
                      "water_estimate_ml"])


def summary_totals(meals: DataFrame, subjects: DataFrame, start=None, end=None) -> DataFrame:
    """Per ``(subject_id, day)`` with a meal: the 13 day sums, meals and on-plan count."""
    days = meals_on_days(meals, subjects, start, end,
                         columns=SUMMARY_NUTRIENTS + ["is_on_plan"])
    return daily_totals(days, SUMMARY_NUTRIENTS, on_plan=True)


def with_notes(df: DataFrame, day_notes: DataFrame) -> DataFrame:
    notes = latest_day_notes(day_notes)
    return (df.join(notes, ["subject_id", "day"], "left")
            .withColumn("trained", F.col("note.trained"))
            .withColumn("workout_notes", F.col("note.workout_notes"))
            .withColumn("water_estimate_ml", F.col("note.water_estimate_ml"))
            .drop("note"))


def daily_summary(meals: DataFrame, day_notes: DataFrame, subjects: DataFrame,
                  start, end) -> DataFrame:
    """The day summary of every subject and day in [start, end]: 13 totals, counts,
    truncated adherence and the subject's latest note for the day."""
    totals = summary_totals(meals, subjects, start, end)
    cal = calendar(subject_universe(subjects, meals), start, end)
    out = cal.join(totals, ["subject_id", "day"], "left")
    out = out.select("subject_id", "day", *summary_values(out))
    notes = day_notes.filter(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    out = with_notes(out, notes)
    return out.withColumnRenamed("day", "summary_date").select(*SUMMARY_COLUMNS)


def list_meals(meals: DataFrame, subjects: DataFrame, start, end) -> DataFrame:
    """Meals whose strict day is in [start, end], with local time and a per-subject rank."""
    days = meals_on_days(meals, subjects, start, end, strict=True)
    once = distinct_meals_on_days(days).withColumn(
        "local_time", wall_clock(F.col("meal_time"), F.col("zone")))
    hour = F.date_trunc("hour", "meal_time")  # a shared account's day is too much for one task
    ranked = row_number_within(once.withColumn("hour", hour), ["subject_id"], "hour",
                               [F.col("meal_time"), F.col("meal_id")])
    return ranked.select(
        "subject_id", "meal_id", F.col("day").alias("strict_day"), "local_time",
        F.col("rank").cast("int").alias("rank"),
        "meal_type", "description", "is_on_plan", "calories", "protein_g", "carbs_g", "fat_g",
        "fiber_g", "calcium_mg", "iron_mg", "magnesium_mg", "potassium_mg", "sodium_mg",
        "vitamin_c_mg", "vitamin_d_mcg", "vitamin_b12_mcg", "zinc_mg", "notes", "cooking_state",
        "portion_weight_g", "portion_basis")


def micronutrient_summary(meals: DataFrame, subjects: DataFrame, as_of, days: int = 7,
                          targets: dict | None = None) -> DataFrame:
    """Totals and means per logged day of fiber and nine micronutrients over the last ``days`` days."""
    targets = {**DAILY_TARGETS, **(targets or {})}
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    meal_days = meals_on_days(meals, subjects, start, end, columns=MICRONUTRIENT_REPORT)
    totals = daily_totals(meal_days, MICRONUTRIENT_REPORT)
    per_subject = totals.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("logged_days"),
        *[F.sum(c).alias(c) for c in MICRONUTRIENT_REPORT])
    everyone = subject_universe(subjects, meals).join(per_subject, "subject_id", "left")
    stack = ", ".join(f"'{c}', CAST({c} AS DECIMAL(18,2)), CAST({float(targets[c])} AS DOUBLE)"
                      for c in MICRONUTRIENT_REPORT)
    long = everyone.selectExpr(
        "subject_id", "CAST(coalesce(logged_days, 0) AS INT) AS logged_days",
        f"stack({len(MICRONUTRIENT_REPORT)}, {stack}) AS (nutrient, total, target)")
    return long.select(
        "subject_id", "nutrient", "logged_days",
        F.coalesce(F.col("total"), F.lit(0).cast("decimal(18,2)")).alias("total"),
        F.when(F.col("logged_days") > 0,
               F.coalesce(F.col("total"), F.lit(0)).cast("double") / F.col("logged_days"))
        .otherwise(F.lit(0.0)).alias("daily_mean"),
        "target")


def _clock_hours(local_time: F.Column) -> F.Column:
    return (F.hour(local_time) + F.minute(local_time) / F.lit(60.0)
            + F.second(local_time) / F.lit(3600.0))


def protein_distribution(meals: DataFrame, subjects: DataFrame, start, end) -> DataFrame:
    """Per subject and strict day: protein total, protein-bearing meals (over 5 g), meals of
    30 g or more, and the longest wall-clock gap between 06:00, those meals and 23:59."""
    days = meals_on_days(meals, subjects, start, end, strict=True,
                         columns=["protein_g", "meal_type"])
    once = distinct_meals_on_days(days).withColumn(
        "local_time", wall_clock(F.col("meal_time"), F.col("zone")))
    qualifies = F.coalesce(F.col("protein_g") > PROTEIN_MEAL_MIN_G, F.lit(False))
    meal = F.struct("meal_time", "meal_id", "local_time", "meal_type", "protein_g",
                    _clock_hours(F.col("local_time")).alias("h"))
    days = once.groupBy("subject_id", "day").agg(
        F.sum("protein_g").alias("total"),
        F.array_sort(F.collect_list(F.when(qualifies, meal))).alias("items"))
    hours = F.concat(F.array(F.lit(6.0)), F.col("items.h"), F.array(F.lit(23 + 59 / 60)))
    gaps = F.zip_with(F.slice("hours", 2, F.size("items") + 1),
                      F.slice("hours", 1, F.size("items") + 1), lambda later, before: later - before)
    return days.withColumn("hours", hours).select(
        "subject_id", "day",
        F.coalesce("total", F.lit(0)).cast("decimal(16,2)").alias("total_protein_g"),
        F.size("items").alias("qualifying_meals"),
        F.size(F.filter("items", lambda x: x["protein_g"] >= PROTEIN_LARGE_MEAL_G)).alias("meals_30g"),
        F.greatest(F.array_max(gaps), F.lit(0.0)).alias("longest_gap_h"),
        F.transform("items", lambda x: F.struct(
            x["local_time"].alias("local_time"), x["meal_type"].alias("meal_type"),
            x["protein_g"].alias("protein_g"))).alias("qualifying"))


def underreported_days(meals: DataFrame, subjects: DataFrame, as_of, days: int = 7,
                       low_kcal: float = LOW_CALORIE_FLOOR, few_meals: int = FEW_MEALS,
                       short_window_h: float = SHORT_WINDOW_HOURS) -> DataFrame:
    """Classify each of the last ``days`` strict days as missing, suspect (with flags) or ok."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    meal_days = meals_on_days(meals, subjects, start, end, strict=True, columns=["calories"])
    totals = daily_totals(meal_days, ["calories"], extra_aggs=[
        F.min("meal_time").alias("first_time"), F.max("meal_time").alias("last_time")])
    cal = calendar(subject_universe(subjects, meals), start, end)
    out = cal.join(totals, ["subject_id", "day"], "left")
    n = F.coalesce(F.col("meals"), F.lit(0))
    kcal = F.coalesce(F.col("calories"), F.lit(0)).cast("decimal(17,2)")
    span = hours_between(F.col("last_time"), F.col("first_time"))
    out = out.select("subject_id", "day", n.cast("int").alias("meals"), kcal.alias("total_kcal"),
                     span.alias("span_h"))
    flags = F.array_compact(F.array(
        F.when(F.col("total_kcal") < low_kcal, F.lit("kcal_baixa")),
        F.when(F.col("meals") < few_meals, F.lit("poucas_refeicoes")),
        F.when(F.col("span_h") < short_window_h, F.lit("janela_curta"))))
    logged = F.col("meals") > 0
    out = out.withColumn("flags", F.when(logged, flags).otherwise(F.array().cast("array<string>")))
    status = (F.when(~logged, F.lit("missing"))
              .when(F.size("flags") > 0, F.lit("suspect")).otherwise(F.lit("ok")))
    return out.select("subject_id", "day", status.alias("status"), "meals", "total_kcal",
                      "span_h", "flags")


def weekday_weekend(meals: DataFrame, subjects: DataFrame, as_of, weeks: int = 2) -> DataFrame:
    """Mean day totals on weekdays versus weekends over the last ``7 * weeks`` strict days."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=7 * weeks - 1)
    cols = ["calories", "protein_g", "carbs_g", "fat_g", "sodium_mg"]
    meal_days = meals_on_days(meals, subjects, start, end, strict=True, columns=cols)
    totals = daily_totals(meal_days, cols)
    totals = totals.select("subject_id", "day", *[_filled(c).alias(c) for c in cols]) \
        .withColumn("weekend", F.weekday("day") >= 5)
    aggs = []
    for side, cond in (("wd", ~F.col("weekend")), ("we", F.col("weekend"))):
        aggs.append(F.count_if(cond).cast("int").alias(f"{side}_days"))
        for c in cols:
            aggs.append(F.avg(F.when(cond, F.col(c).cast("double"))).alias(f"{side}_{c}"))
    out = totals.groupBy("subject_id").agg(*aggs)
    gap = F.when((F.col("wd_days") > 0) & (F.col("we_days") > 0),
                 F.lit(100.0) * (F.col("we_calories") - F.col("wd_calories"))
                 / F.greatest(F.col("wd_calories"), F.lit(1.0)))
    return out.withColumn("kcal_gap_pct", gap)


def _retrospective(df: DataFrame, calorie_target: float) -> DataFrame:
    out = df.groupBy("subject_id", "week_end").agg(
        F.count(F.lit(1)).cast("int").alias("days_present"),
        F.avg(F.coalesce(F.col("total_calories"), F.lit(0)).cast("double")).alias("mean_calories"),
        F.avg(F.coalesce(F.col("total_protein_g"), F.lit(0)).cast("double")).alias("mean_protein_g"),
        F.count_if(F.col("trained")).cast("int").alias("days_trained"),
        F.avg(F.coalesce(F.col("adherence_pct"), F.lit(0)).cast("double")).alias("mean_adherence_pct"))
    return out.select("subject_id", "week_end", "days_present", "mean_calories",
                      pct_of(F.col("mean_calories"), calorie_target).alias("pct_calories"),
                      "mean_protein_g", "days_trained", "mean_adherence_pct")


def weekly_retrospective(daily_summaries: DataFrame,
                         calorie_target: float = DAILY_TARGETS["calories"]) -> DataFrame:
    """Per subject and Monday-to-Sunday week of stored summaries: presence, means and training days."""
    df = daily_summaries.withColumn("week_end", F.date_add(week_start(F.col("summary_date")), 6))
    return _retrospective(df, calorie_target)


def retrospective_ending(daily_summaries: DataFrame, day,
                         calorie_target: float = DAILY_TARGETS["calories"]) -> DataFrame:
    """The same look back over the seven stored days ``[day - 6, day]``, for any weekday."""
    end = as_date(day)
    window = daily_summaries.filter(F.col("summary_date").between(
        F.lit(end - dt.timedelta(days=6)), F.lit(end)))
    return _retrospective(window.withColumn("week_end", F.lit(end)), calorie_target)


def weekly_breaches(meals: DataFrame, subjects: DataFrame, start_week, end_week,
                    targets: dict | None = None) -> DataFrame:
    """Per subject, week and alert nutrient: mean daily intake over logged days and breach."""
    targets = {**DAILY_TARGETS, **(targets or {})}
    start = as_date(start_week)
    end = as_date(end_week) + dt.timedelta(days=6)
    cols = [col for _, col, _ in ALERT_NUTRIENTS]
    meal_days = meals_on_days(meals, subjects, start, end, columns=cols)
    totals = daily_totals(meal_days, cols)
    weekly = totals.withColumn("week_start", week_start(F.col("day"))).groupBy(
        "subject_id", "week_start").agg(
        F.count(F.lit(1)).cast("int").alias("logged_days"), *[F.sum(c).alias(c) for c in cols])
    stack = ", ".join(f"'{key}', CAST(coalesce({col}, 0) AS DOUBLE), "
                      f"CAST({float(targets[col])} AS DOUBLE)" for key, col, _ in ALERT_NUTRIENTS)
    long = weekly.selectExpr("subject_id", "week_start", "logged_days",
                             f"stack({len(ALERT_NUTRIENTS)}, {stack}) AS (nutrient, week_sum, target)")
    mean = F.col("week_sum") / F.col("logged_days")
    above = F.col("nutrient").isin(*ABOVE_TARGET_ALERTS)
    return long.select(
        "subject_id", "week_start", "nutrient", "logged_days", mean.alias("mean_daily"), "target",
        F.when(above, mean > F.col("target")).otherwise(mean < F.col("target")).alias("breach"))


def population_nutrient_gaps(breaches: DataFrame) -> DataFrame:
    """Per week and nutrient: subjects logging, subjects breaching and their share."""
    return breaches.groupBy("week_start", "nutrient").agg(
        F.count(F.lit(1)).alias("subjects_logged"),
        F.count_if(F.col("breach")).alias("subjects_breaching")).withColumn(
        "share", F.col("subjects_breaching") / F.col("subjects_logged"))


def logging_streaks(meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Maximal runs of consecutive effective days with a meal, per subject.

    Works on distinct subject-days, so a subject's window is bounded by its
    calendar span, not by how many meals it logs.
    """
    days = meals_on_days(meals, subjects, columns=[]).select("subject_id", "day").distinct()
    w = Window.partitionBy("subject_id").orderBy("day")
    islands = days.withColumn("island", F.date_sub(F.col("day"), F.row_number().over(w)))
    out = islands.groupBy("subject_id", "island").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"))
    return out.select("subject_id", "streak_start", "streak_end",
                      (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days"))


def late_entries(meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject and strict day with a meal logged over 24 h late: late, early and worst delay."""
    df = meals_on_days(meals, subjects, strict=True, columns=[])
    once = distinct_meals_on_days(df).withColumn(
        "delay_h", hours_between(F.col("logged_at"), F.col("meal_time")))
    out = once.groupBy("subject_id", "day").agg(
        F.count_if(F.col("delay_h") > 24).cast("int").alias("late_meals"),
        F.count_if(F.col("delay_h") < 0).cast("int").alias("early_meals"),
        F.max("delay_h").alias("max_delay_h"))
    return out.filter(F.col("late_meals") > 0)


def meal_timing_profile(meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject and local hour: timed meals, their share of the subject's meals, protein."""
    df = meals_on_days(meals, subjects, strict=True, columns=["protein_g"])
    once = distinct_meals(df).withColumn(
        "hour", F.hour(wall_clock(F.col("meal_time"), F.col("zone"))))
    per_hour = once.groupBy("subject_id", "hour").agg(
        F.count(F.lit(1)).alias("meals"),
        F.coalesce(F.sum("protein_g"), F.lit(0)).cast("decimal(16,2)").alias("protein_g"))
    total = F.sum("meals").over(Window.partitionBy("subject_id"))
    return per_hour.select("subject_id", F.col("hour").cast("int").alias("hour"), "meals",
                           (F.col("meals") / total).alias("share"), "protein_g")


def chronic_deficiencies(breaches: DataFrame) -> DataFrame:
    """Per subject and alert nutrient with a breaching week: the longest run of consecutive
    breaching weeks, the run still going at the last logged week, and week counts.

    Runs are gaps-and-islands over the breaching weeks of one key (a window
    bounded by the calendar, not by how much the subject logs); a week without
    any logged day breaks a run.
    """
    keys = ["subject_id", "nutrient"]
    hits = breaches.filter(F.col("breach")).select(*keys, "week_start")
    w = Window.partitionBy(*keys).orderBy("week_start")
    runs = (hits.withColumn("island", F.date_sub(F.col("week_start"), F.row_number().over(w) * 7))
            .groupBy(*keys, "island").agg(F.min("week_start").alias("run_start"),
                                          F.max("week_start").alias("run_end"),
                                          F.count(F.lit(1)).alias("weeks")))
    longest = runs.groupBy(*keys).agg(
        F.max_by(F.struct("weeks", "run_start"), F.struct("weeks", F.col("run_start"))).alias("best"),
        F.sum("weeks").cast("int").alias("breach_weeks"))
    last = breaches.groupBy(*keys).agg(F.max("week_start").alias("last_week"),
                                       F.count(F.lit(1)).cast("int").alias("logged_weeks"))
    current = runs.join(last, keys).filter(F.col("run_end") == F.col("last_week")).select(
        *keys, F.col("weeks").alias("current_weeks"))
    out = longest.join(last, keys).join(current, keys, "left")
    return out.select(
        *keys, F.col("best.weeks").cast("int").alias("longest_run_weeks"),
        F.col("best.run_start").alias("longest_run_start"),
        F.coalesce(F.col("current_weeks"), F.lit(0)).cast("int").alias("current_run_weeks"),
        "breach_weeks", "logged_weeks")
