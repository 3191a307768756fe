"""Physical-plan checks: the batch reports stay JVM-side, never build a cartesian
product, and push filters and column pruning into the Parquet scan."""

from __future__ import annotations

import pytest

from platewise.plans import alerts, body, insights, nutrition, training

READ_ONLY_JOBS = [
    nutrition.daily_macros, nutrition.daily_nutrition, nutrition.daily_summary, nutrition.list_meals,
    nutrition.micronutrient_summary, nutrition.protein_distribution, nutrition.underreported_days,
    nutrition.weekday_weekend, nutrition.weekly_retrospective, nutrition.weekly_breaches,
    nutrition.logging_streaks, nutrition.late_entries, nutrition.meal_timing_profile,
    alerts.replay_alerts, alerts.alert_trace, alerts.active_alerts, alerts.resolved_alerts,
    body.measurement_reminders, body.weight_asof, body.weight_moving_averages, body.pre_weigh_intake,
    body.weight_context, body.weight_trend, training.list_workouts, training.training_volume,
    training.top_exercises, training.training_adherence, training.exercise_progression,
    training.plateau_detection, training.weekly_training_load, training.personal_records,
    insights.approx_calorie_quantiles, insights.approx_active_subjects, insights.approx_top_foods,
    insights.subject_dashboard, nutrition.chronic_deficiencies, alerts.alert_recurrence,
    body.weight_trend_population,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_is_jvm_side_without_cartesian(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_day_range_reaches_the_scan(spark, data_root):
    df = nutrition.daily_macros(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "meals.parquet" in line]
    meals_scan = [line for line in scans if "meal_time" in line.split("ReadSchema:")[1]][0]
    assert "PushedFilters: [Or(" in meals_scan
    assert all(line.split("ReadSchema:")[1].strip() == "struct<subject_id:bigint>"
               for line in scans if line is not meals_scan)
    read_schema = meals_scan.split("ReadSchema:")[1]
    assert "description" not in read_schema and "sodium_mg" not in read_schema


def test_workout_reports_prune_columns(spark, data_root):
    df = training.training_volume(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    sets_scan = [line for line in text.splitlines() if "workout_sets.parquet" in line][0]
    assert "notes" not in sets_scan.split("ReadSchema:")[1]


# Windows without a partition are allowed only where they number an already-limited top-k.
TOP_K_NUMBERING = {"approx_top_foods", "search_exercises"}


def unpartitioned_windows(text: str) -> list[str]:
    import re
    found = []
    for first in re.findall(r"windowspecdefinition\(([^,)]*)", text):
        item = first.strip()
        if item.startswith("specifiedwindowframe") or " ASC" in item or " DESC" in item:
            found.append(item)
    return found


@pytest.mark.parametrize("job", READ_ONLY_JOBS + [training.search_exercises],
                         ids=[j.__name__ for j in READ_ONLY_JOBS + [training.search_exercises]])
def test_no_unpartitioned_window_over_facts(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    if job.__name__ in TOP_K_NUMBERING:
        assert "TakeOrderedAndProject" in text or "GlobalLimit" in text or "Limit" in text
        assert unpartitioned_windows(text)
    else:
        assert unpartitioned_windows(text) == []
