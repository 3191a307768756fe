"""One overview row per subject for a date, assembled from the other reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.time import as_date, week_start
from platewise.operators import alerts, body, nutrition, training


def subject_dashboard(subjects: DataFrame, meals: DataFrame, body_metrics: DataFrame,
                      workouts: DataFrame, training_plans: DataFrame, alert_events: DataFrame,
                      as_of) -> DataFrame:
    day = as_date(as_of)
    today = nutrition.daily_macros(meals, subjects, day, day).select(
        "subject_id", F.col("calories").alias("calories_today"), F.col("meals").alias("meals_today"))
    weight = body.weight_asof(body_metrics, day, day).select("subject_id", "weight_date", "weight_kg")
    avg = body.weight_moving_averages(body_metrics, day, day).select("subject_id", "avg_7d")
    status = body.measurement_reminders(subjects, body_metrics, day).select(
        "subject_id", F.col("status").alias("measurement_status"))
    this_week = week_start(F.lit(day))
    sessions = workouts.filter((week_start(F.col("workout_date")) == this_week)
                               & training.done()).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("sessions_week"))
    adherence = training.training_adherence(workouts, training_plans, day, 1).select(
        "subject_id", "adherence_pct")
    open_alerts = alerts.active_alerts(alerts.episodes_as_of(alert_events, day)).groupBy(
        "subject_id").agg(F.count(F.lit(1)).alias("open_alerts"))
    out = subjects.select("subject_id")
    for part in (today, weight, avg, status, sessions, adherence, open_alerts):
        out = out.join(part, "subject_id", "left")
    return out.select(
        "subject_id", "calories_today", "meals_today", "weight_date", "weight_kg", "avg_7d",
        "measurement_status", F.coalesce(F.col("sessions_week"), F.lit(0)).cast("long")
        .alias("sessions_week"), "adherence_pct",
        F.coalesce(F.col("open_alerts"), F.lit(0)).cast("long").alias("open_alerts"))
