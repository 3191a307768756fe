"""Runnable population and exploratory jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import adhoc, approx, dashboard, graph, models
from platewise.session import storage_root
from platewise.sources.tables import Tables


#: Do people eat differently on training days?
EATING_ON_TRAINING_DAYS = """
WITH once AS (
    SELECT DISTINCT meal_id, subject_id, coalesce(meal_time, logged_at) AS eaten_at, calories, protein_g FROM meals
), placed AS (
    SELECT once.*, CAST(convert_timezone(current_timezone(), coalesce(time_zone, 'Europe/Lisbon'),
                                         CAST(eaten_at AS TIMESTAMP_NTZ)) AS DATE) AS day
    FROM once LEFT JOIN subjects ON subjects.subject_id = once.subject_id
), eaten AS (
    SELECT subject_id, day, CAST(coalesce(sum(calories), 0) AS DOUBLE) AS kcal,
           CAST(coalesce(sum(protein_g), 0) AS DOUBLE) AS protein_g
    FROM placed GROUP BY subject_id, day
), trained AS (
    SELECT DISTINCT subject_id, workout_date AS day, true AS trained FROM workouts WHERE NOT coalesce(skipped, false)
)
SELECT subject_id, count_if(trained) AS training_days,
       avg(kcal) FILTER (WHERE trained) AS training_kcal, avg(protein_g) FILTER (WHERE trained) AS training_protein_g,
       count_if(trained IS NULL) AS rest_days,
       avg(kcal) FILTER (WHERE trained IS NULL) AS rest_kcal,
       avg(protein_g) FILTER (WHERE trained IS NULL) AS rest_protein_g
FROM eaten LEFT JOIN trained USING (subject_id, day) GROUP BY subject_id
"""


def adhoc_query(spark: SparkSession, tables_dir: str, sql: str = EATING_ON_TRAINING_DAYS) -> DataFrame:
    """The answer to any question in SQL over the stored tables.

    The default one compares mean calories and protein of each subject's training and rest
    days; days without a logged meal are left out.
    """
    return adhoc.adhoc_query(spark, tables_dir, sql)


def approx_calorie_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx.approx_calorie_quantiles(t.meals, t.subjects)


def approx_active_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_subjects(Tables(spark, tables_dir).meals)


def approx_top_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_foods(Tables(spark, tables_dir).meals)


def exercise_substitution_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    storage_root(spark)  # makes sure a checkpoint folder is configured
    t = Tables(spark, tables_dir)
    return graph.exercise_substitution_groups(t.workout_sets, t.exercises)


def calorie_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.calorie_imputation(Tables(spark, tables_dir).meals)


def subject_dashboard(spark: SparkSession, tables_dir: str, as_of="2026-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard.subject_dashboard(t.subjects, t.meals, t.body_metrics, t.workouts,
                                       t.training_plans, t.alert_events, as_of)
