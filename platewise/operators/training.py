"""Strength-training reports over sessions (``workouts``) and their sets.

Sets reach their session's subject and date through an equi-join on
``workout_id`` (both sides shuffle on it; one session's sets are few, so the
join has no hot key).  Per-subject rankings run over aggregated rows (weeks,
exercise names), never over raw sets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.asof import latest_before
from platewise.functions.constants import REQUIRED_SPLIT_GROUPS
from platewise.functions.numeric import divided_half_up
from platewise.functions.time import as_date, week_start
from platewise.functions.windows import row_number_within
from platewise.operators.body import believable_weights

PLAN_COLUMNS = ["plan_id", "subject_id", "created_at", "days_per_week_min", "days_per_week_max",
                "split_type", "cardio_days", "is_active", "notes"]


def done(col: str = "skipped") -> F.Column:
    """A session counts as done unless it is marked skipped (unknown counts as done)."""
    return ~F.coalesce(F.col(col), F.lit(False))


def sets_with_sessions(workout_sets: DataFrame, sessions: DataFrame,
                       session_cols=("subject_id", "workout_date")) -> DataFrame:
    return workout_sets.join(sessions.select("workout_id", *session_cols), "workout_id")


def list_workouts(workouts: DataFrame, workout_sets: DataFrame, start, end) -> DataFrame:
    """Sessions dated in [start, end] with set counts, newest first per subject."""
    sessions = workouts.filter(F.col("workout_date").between(F.lit(as_date(start)),
                                                             F.lit(as_date(end))))
    counts = (workout_sets.select("workout_id")
              .join(sessions.select("workout_id"), "workout_id", "left_semi")
              .groupBy("workout_id").agg(F.count(F.lit(1)).alias("set_count")))
    out = sessions.join(counts, "workout_id", "left").withColumn(
        "set_count", F.coalesce(F.col("set_count"), F.lit(0)).cast("long"))
    ranked = row_number_within(out, ["subject_id"], "workout_date", [F.col("workout_id").desc()],
                               bucket_descending=True)
    return ranked.select("subject_id", "workout_id", "workout_date", "workout_type", "skipped",
                         "set_count", F.col("rank").cast("int").alias("rank"))


def training_volume(subjects: DataFrame, workouts: DataFrame, workout_sets: DataFrame,
                    as_of, days: int = 30) -> DataFrame:
    """Per subject: done sessions, their sets and lifted volume over the last ``days`` days."""
    hi = as_date(as_of)
    lo = hi - dt.timedelta(days=days - 1)
    sessions = workouts.filter(F.col("workout_date").between(F.lit(lo), F.lit(hi)) & done())
    per_subject = sessions.groupBy("subject_id").agg(F.count(F.lit(1)).alias("sessions"))
    lifted = sets_with_sessions(workout_sets, sessions, ("subject_id",)).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("sets"), F.sum(F.col("weight_kg") * F.col("reps")).alias("volume"))
    everyone = subjects.select("subject_id").unionByName(workouts.select("subject_id")).distinct()
    out = everyone.join(per_subject, "subject_id", "left").join(lifted, "subject_id", "left")
    return out.select(
        "subject_id", F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("sets"), F.lit(0)).cast("long").alias("sets"),
        F.coalesce(F.col("volume"), F.lit(0)).cast("decimal(27,2)").alias("volume"))


def top_exercises(workouts: DataFrame, workout_sets: DataFrame, as_of, days: int = 30,
                  top: int = 5) -> DataFrame:
    """Each subject's ``top`` exercise names by set count, with their heaviest load."""
    hi = as_date(as_of)
    lo = hi - dt.timedelta(days=days - 1)
    sessions = workouts.filter(F.col("workout_date").between(F.lit(lo), F.lit(hi)))
    groups = sets_with_sessions(workout_sets, sessions, ("subject_id",)).groupBy(
        "subject_id", "exercise_name").agg(F.count(F.lit(1)).alias("sets"),
                                           F.max("weight_kg").alias("max_weight_kg"))
    w = Window.partitionBy("subject_id").orderBy(F.col("sets").desc(),
                                                 F.col("exercise_name").asc_nulls_last())
    ranked = groups.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("subject_id", "rank", "exercise_name", "sets", "max_weight_kg")


def active_plan(training_plans: DataFrame) -> DataFrame:
    """Per subject, the active plan (``is_active`` true) with the largest plan_id."""
    active = training_plans.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    best = active.groupBy("subject_id").agg(
        F.max_by(F.struct(*PLAN_COLUMNS), "plan_id").alias("p"))
    return best.select("p.*").select(*PLAN_COLUMNS)


def required_groups(split_type: F.Column, split_groups: dict | None = None) -> F.Column:
    expr = F.array().cast("array<string>")
    for name, groups in (split_groups or REQUIRED_SPLIT_GROUPS).items():
        expr = F.when(split_type == name, F.array(*[F.lit(g) for g in groups])).otherwise(expr)
    return expr


def training_adherence(workouts: DataFrame, training_plans: DataFrame, as_of,
                       weeks: int = 2, split_groups: dict | None = None) -> DataFrame:
    """Per subject with an active plan and each of the last ``weeks`` calendar weeks:
    sessions done and skipped, adherence to the plan's minimum, groups trained and missed."""
    hi = as_date(as_of)
    this_week = hi - dt.timedelta(days=hi.weekday())
    first_week = this_week - dt.timedelta(days=7 * (weeks - 1))
    plan = active_plan(training_plans).select("subject_id", "days_per_week_min", "split_type")
    cal = plan.select("subject_id", "days_per_week_min", "split_type",
                      F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("i")).withColumn(
        "week_start", F.date_sub(F.lit(this_week), F.col("i") * 7)).drop("i")
    sessions = workouts.filter(F.col("workout_date").between(
        F.lit(first_week), F.lit(this_week + dt.timedelta(days=6)))).withColumn(
        "week_start", week_start(F.col("workout_date")))
    trained = F.when(done() & F.col("split_day").isNotNull() & (F.col("split_day") != ""),
                     F.col("split_day"))
    per_week = sessions.groupBy("subject_id", "week_start").agg(
        F.count_if(done()).alias("done"),
        F.count_if(F.coalesce(F.col("skipped"), F.lit(False))).alias("skipped"),
        F.collect_set(trained).alias("groups"))
    out = cal.join(per_week, ["subject_id", "week_start"], "left")
    n_done = F.coalesce(F.col("done"), F.lit(0))
    groups = F.array_sort(F.coalesce(F.col("groups"), F.array().cast("array<string>")))
    return out.select(
        "subject_id", "week_start", n_done.cast("int").alias("done"),
        F.coalesce(F.col("skipped"), F.lit(0)).cast("int").alias("skipped"),
        F.least(F.lit(100.0), F.lit(100.0) * n_done
                / F.greatest(F.col("days_per_week_min"), F.lit(1))).alias("adherence_pct"),
        groups.alias("groups_trained"),
        F.array_sort(F.array_except(required_groups(F.col("split_type"), split_groups), groups))
        .alias("groups_missed"))


def like_term(term: str) -> str:
    """LIKE pattern for 'contains term', where only % and _ in the term are special."""
    return "%" + term.lower().replace("\\", "\\\\") + "%"


def search_exercises(exercises: DataFrame, term: str, limit: int = 20) -> DataFrame:
    """Active catalog entries whose name or muscle group contains ``term`` (case ignored)."""
    pattern = like_term(term)
    hit = (F.lower(F.col("name")).like(pattern)
           | F.lower(F.coalesce(F.col("muscle_group"), F.lit(""))).like(pattern))
    found = exercises.filter(F.coalesce(F.col("is_active"), F.lit(False)) & hit)
    order = [F.col("muscle_group").asc_nulls_last(), F.col("name"), F.col("exercise_id")]
    first = found.orderBy(*order).limit(limit)
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "exercise_id",
                        "name", "muscle_group", "equipment", "difficulty")


def weekly_best(workouts: DataFrame, workout_sets: DataFrame, term: str) -> DataFrame:
    """Per subject and week with sets whose name contains ``term``: best load and best reps."""
    sets = workout_sets.filter(F.lower(F.col("exercise_name")).like(like_term(term))) \
        .select("workout_id", "weight_kg", "reps")
    dated = sets_with_sessions(sets, workouts)
    return dated.groupBy("subject_id", week_start(F.col("workout_date")).alias("week_start")).agg(
        F.max("weight_kg").alias("max_weight_kg"), F.max("reps").alias("max_reps"))


def _newest_weeks(weekly: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("subject_id").orderBy(F.col("week_start").desc())
    return weekly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def exercise_progression(workouts: DataFrame, workout_sets: DataFrame, term: str,
                         weeks: int = 8) -> DataFrame:
    """The latest ``weeks`` weeks with matching sets per subject, newest first."""
    ranked = _newest_weeks(weekly_best(workouts, workout_sets, term), weeks)
    return ranked.select("subject_id", "rank", "week_start", "max_weight_kg", "max_reps")


def plateau_detection(workouts: DataFrame, workout_sets: DataFrame, term: str) -> DataFrame:
    """Plateau when the two newest matching weeks have the same best load (NULLs equal)."""
    top2 = _newest_weeks(weekly_best(workouts, workout_sets, term), 2)
    out = top2.groupBy("subject_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("week_start"))).alias("latest_week"),
        F.max(F.when(F.col("rank") == 1, F.col("max_weight_kg"))).alias("latest_kg"),
        F.max(F.when(F.col("rank") == 2, F.col("week_start"))).alias("previous_week"),
        F.max(F.when(F.col("rank") == 2, F.col("max_weight_kg"))).alias("previous_kg"))
    plateau = F.col("previous_week").isNotNull() & F.col("latest_kg").eqNullSafe(F.col("previous_kg"))
    return out.withColumn("plateau", plateau)


def weekly_training_load(workouts: DataFrame, workout_sets: DataFrame) -> DataFrame:
    """Per subject and calendar week: sessions done and skipped, sets, volume, mean RPE."""
    wk = workouts.withColumn("week_start", week_start(F.col("workout_date")))
    sessions = wk.groupBy("subject_id", "week_start").agg(
        F.count_if(done()).alias("sessions"),
        F.count_if(F.coalesce(F.col("skipped"), F.lit(False))).alias("skipped_sessions"))
    lifted = sets_with_sessions(workout_sets, wk.filter(done()), ("subject_id", "week_start")) \
        .groupBy("subject_id", "week_start").agg(
            F.count(F.lit(1)).alias("sets"),
            F.sum(F.col("weight_kg") * F.col("reps")).alias("volume"),
            F.avg(F.col("rpe").cast("double")).alias("mean_rpe"))
    out = sessions.join(lifted, ["subject_id", "week_start"], "left")
    return out.select(
        "subject_id", "week_start", F.col("sessions").cast("long"),
        F.col("skipped_sessions").cast("long"),
        F.coalesce(F.col("sets"), F.lit(0)).cast("long").alias("sets"),
        F.coalesce(F.col("volume"), F.lit(0)).cast("decimal(27,2)").alias("volume"),
        F.col("mean_rpe").cast("double").alias("mean_rpe"))


def personal_records(workouts: DataFrame, workout_sets: DataFrame) -> DataFrame:
    """Per subject and catalog exercise: heaviest load, first date, most reps at it, set count.

    Two map-side-combined aggregates (per load, then per exercise) instead of
    a join back to the sets, so a very active subject is never one task.
    """
    sets = workout_sets.filter(F.col("exercise_id").isNotNull() & F.col("weight_kg").isNotNull())
    dated = sets_with_sessions(sets, workouts.filter(done()))
    per_load = dated.groupBy("subject_id", "exercise_id", "weight_kg").agg(
        F.min("workout_date").alias("first_date"), F.max("reps").alias("best_reps"),
        F.count(F.lit(1)).alias("sets_at_best"))
    best = per_load.groupBy("subject_id", "exercise_id").agg(F.max_by(
        F.struct("weight_kg", "first_date", "best_reps", "sets_at_best"), "weight_kg").alias("b"))
    return best.select("subject_id", "exercise_id", F.col("b.weight_kg").alias("best_kg"),
                       "b.first_date", "b.best_reps", "b.sets_at_best")


def catalog_muscles(exercises: DataFrame) -> DataFrame:
    """``exercise_id, name_key, muscles`` of each catalog entry, inactive ones included.

    ``muscles`` names each muscle once and tells whether it is the primary one.
    """
    primary = F.nullif(F.trim(F.lower("muscle_group")), F.lit(""))
    parts = F.transform(F.split(F.coalesce("secondary_muscles", F.lit("")), ","),
                        lambda part: F.trim(F.lower(part)))
    others = F.filter(F.array_distinct(parts),
                      lambda part: (part != "") & ~part.eqNullSafe(F.col("primary")))

    def tagged(muscle: F.Column, main: bool) -> F.Column:
        return F.struct(muscle.alias("muscle"), F.lit(main).alias("main"))

    entries = exercises.dropDuplicates(["exercise_id"]).withColumn("primary", primary)
    first = F.when(F.col("primary").isNotNull(), F.array(tagged(F.col("primary"), True))).otherwise(F.array())
    return entries.select("exercise_id", F.lower("name").alias("name_key"),
                          F.concat(first, F.transform(others, lambda m: tagged(m, False))).alias("muscles"))


def muscle_balance(workouts: DataFrame, workout_sets: DataFrame, exercises: DataFrame) -> DataFrame:
    """Per subject, week and muscle: sets that train it first or on the side, and lifted volume.

    Sets are summed per exercise before they meet the catalog, so a popular exercise is
    no hot key.  Those without a catalog id are looked up by name.
    """
    sets = sets_with_sessions(workout_sets, workouts.filter(done()))
    by_name = F.when(F.col("exercise_id").isNull(), F.lower("exercise_name"))
    trained = sets.groupBy("subject_id", week_start(F.col("workout_date")).alias("week_start"),
                           "exercise_id", by_name.alias("name_key")).agg(
        F.count(F.lit(1)).alias("sets"), F.sum(F.col("weight_kg") * F.col("reps")).alias("volume"))
    catalog = catalog_muscles(exercises)
    named = catalog.groupBy("name_key").agg(F.min_by("muscles", "exercise_id").alias("named_muscles"))
    found = F.coalesce("muscles", "named_muscles", F.array())
    unknown = F.array(F.struct(F.lit("unknown").alias("muscle"), F.lit(True).alias("main")))
    spread = (trained.join(catalog.drop("name_key"), "exercise_id", "left").join(named, "name_key", "left")
              .select("subject_id", "week_start", "sets", "volume",
                      F.inline(F.when(F.size(found) > 0, found).otherwise(unknown))))

    def total(column: str, where: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))

    return spread.groupBy("subject_id", "week_start", "muscle").agg(
        total("sets", F.col("main")).alias("primary_sets"),
        total("sets", ~F.col("main")).alias("secondary_sets"),
        total("volume", F.col("main")).cast("decimal(27,2)").alias("volume"))


def relative_strength(workouts: DataFrame, workout_sets: DataFrame, body_metrics: DataFrame) -> DataFrame:
    """Per subject and exercise: the heaviest load relative to what the subject weighed then.

    Subjects are ranked within each exercise.  The ratio has four decimals, so an exercise
    has few different ones however many people do it; ranks come from their counts.
    """
    exercise, best = ["subject_id", "exercise_id"], ["ratio", "before", "first_set"]
    loads = sets_with_sessions(
        workout_sets.filter("exercise_id IS NOT NULL AND weight_kg IS NOT NULL"), workouts.filter(done())
    ).groupBy(*exercise, "workout_date", "weight_kg").agg(F.min("set_id").alias("set_id"))
    days = loads.select("subject_id", F.col("workout_date").alias("measurement_date")).distinct()
    weighed = latest_before(days, believable_weights(body_metrics), ["subject_id"], "measurement_date").select(
        "subject_id", F.col("measurement_date").alias("workout_date"), F.col("latest.weight_kg").alias("body_kg"))
    # In whole hundredths of a kilogram, so that halves round up exactly.
    load, body = (F.col("weight_kg") * 100).cast("long"), (F.col("body_kg") * 100).cast("long")
    ratio = divided_half_up(load * 10000, body)
    rated = loads.join(weighed.filter("body_kg IS NOT NULL"), ["subject_id", "workout_date"]).select(
        *exercise, "workout_date", F.col("weight_kg").alias("load_kg"), "body_kg", ratio.alias("ratio"),
        (-F.datediff("workout_date", F.lit("1970-01-01"))).alias("before"), (-F.col("set_id")).alias("first_set"))
    top = rated.groupBy(*exercise).agg(F.max_by(
        F.struct("workout_date", "load_kg", "body_kg", "ratio"), F.struct(*best)).alias("top")).select(
        *exercise, "top.*")
    counts = top.groupBy("exercise_id", "ratio").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("exercise_id")
    above = whole.orderBy(F.col("ratio").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("exercise_id", "ratio", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank"),
                          F.sum("n").over(whole).alias("subjects"))
    return top.join(ranks, ["exercise_id", "ratio"]).select(
        *exercise, "workout_date", "load_kg", "body_kg",
        (F.col("ratio") / F.lit(10000).cast("decimal(5,0)")).cast("decimal(8,4)").alias("ratio"), "rank", "subjects")
