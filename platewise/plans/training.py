"""Runnable training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import training as ops
from platewise.sources.tables import Tables


def list_workouts(spark: SparkSession, tables_dir: str, start="2026-05-31",
                  end="2026-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.list_workouts(t.workouts, t.workout_sets, start, end)


def training_volume(spark: SparkSession, tables_dir: str, as_of="2026-06-30",
                    days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.training_volume(t.subjects, t.workouts, t.workout_sets, as_of, days)


def top_exercises(spark: SparkSession, tables_dir: str, as_of="2026-06-30",
                  days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.top_exercises(t.workouts, t.workout_sets, as_of, days)


def active_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.active_plan(Tables(spark, tables_dir).training_plans)


def training_adherence(spark: SparkSession, tables_dir: str, as_of="2026-06-30",
                       weeks: int = 2) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.training_adherence(t.workouts, t.training_plans, as_of, weeks)


def search_exercises(spark: SparkSession, tables_dir: str, term: str = "rem") -> DataFrame:
    return ops.search_exercises(Tables(spark, tables_dir).exercises, term)


def exercise_progression(spark: SparkSession, tables_dir: str, term: str = "agach") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.exercise_progression(t.workouts, t.workout_sets, term)


def plateau_detection(spark: SparkSession, tables_dir: str, term: str = "agach") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.plateau_detection(t.workouts, t.workout_sets, term)


def weekly_training_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.weekly_training_load(t.workouts, t.workout_sets)


def personal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.personal_records(t.workouts, t.workout_sets)


def muscle_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sets and volume per subject and muscle."""
    t = Tables(spark, tables_dir)
    return ops.muscle_balance(t.workouts, t.workout_sets, t.exercises)


def relative_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.relative_strength(t.workouts, t.workout_sets, t.body_metrics)
