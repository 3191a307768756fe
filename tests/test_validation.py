"""Every reason for which a stored row does not pass, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from platewise.operators.quality import ROW_ID
from platewise.plans.maintenance import validate_tables
from platewise.sources.schemas import TABLE_SCHEMAS
from tests.helpers import frame

DAY = dt.date(2026, 6, 1)
ROWS = {
    "subjects": [{"subject_id": 1}],
    "exercises": [{"exercise_id": 1, "name": "x" * 151}, {"exercise_id": 2, "name": "x" * 150}],
    "meals": [{"meal_id": 1, "subject_id": 1, "description": "twice"}] * 3 + [
        {"meal_id": 2, "subject_id": 1}, {"meal_id": 2, "subject_id": 1, "description": "other"},
        {"meal_id": 3, "subject_id": 9}, {"meal_id": 3, "subject_id": 9},
        {"meal_id": 4, "subject_id": None, "meal_type": "y" * 51}, {"meal_id": 5, "subject_id": 1}],
    "daily_summaries": [{"summary_id": i, "subject_id": 1, "summary_date": DAY + dt.timedelta(i // 3)}
                        for i in (1, 2, 3)],
    "workouts": [{"workout_id": 1, "subject_id": 1}],
    "workout_sets": [{"set_id": 1, "workout_id": 1}, {"set_id": 2, "workout_id": 7, "exercise_id": 8},
                     {"set_id": 3, "workout_id": 1, "exercise_id": 2}],
}


def test_every_reason_is_found_and_clean_rows_stay(spark, tmp_path):
    tables, checked = str(tmp_path / "tables"), str(tmp_path / "checked")
    for name in ROW_ID:
        frame(spark, TABLE_SCHEMAS[name], ROWS.get(name, [])).write.parquet(f"{tables}/{name}.parquet")
    assert {tuple(r) for r in validate_tables(spark, tables, checked).collect()} == {
        ("exercises", 1, "too_long"), ("meals", 1, "duplicate_id"), ("meals", 2, "duplicate_id"),
        ("meals", 3, "duplicate_id"), ("meals", 3, "unknown_subject"), ("meals", 4, "unknown_subject"),
        ("meals", 4, "too_long"), ("daily_summaries", 1, "duplicate_day"), ("daily_summaries", 2, "duplicate_day"),
        ("workout_sets", 2, "unknown_workout"), ("workout_sets", 2, "unknown_exercise")}

    def ids(name: str, state: str) -> list:
        rows = spark.read.parquet(f"{checked}/{name}/state={state}")
        return sorted((r[ROW_ID[name]], r.copies) for r in rows.collect())

    assert ids("meals", "clean") == [(1, 1), (5, 1)]
    assert ids("meals", "faulty") == [(1, 2), (2, 1), (2, 1), (3, 2), (4, 1)]
    assert ids("workout_sets", "clean") == [(1, 1), (3, 1)]
    assert ids("daily_summaries", "clean") == [(3, 1)]
