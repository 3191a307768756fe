"""Food medians, muscles and erasure on small tables worked out by hand."""

from __future__ import annotations

from platewise.operators import erasure, foods, training
from platewise.sources.schemas import EXERCISES, MEALS, TABLE_SCHEMAS, WORKOUT_SETS, WORKOUTS
from tests.helpers import frame, utc


def test_gaps_take_the_median_of_the_same_food(spark):
    values = {1: ("Soup ", 100), 2: ("soup", 100.01), 3: (" SOUP", None), 4: ("rice", None), 5: (None, None)}
    rows = [{"meal_id": i, "subject_id": i, "description": d, "calories": c} for i, (d, c) in values.items()]
    found = {r["meal_id"]: (r["calories"] and float(r["calories"]), r["filled"])
             for r in foods.complete_nutrients(frame(spark, MEALS, rows + rows[:1])).collect()}
    assert found == {1: (100.0, []), 2: (100.01, []), 3: (100.01, ["calories"]), 4: (None, []), 5: (None, [])}


def test_muscles_count_once_and_sets_without_one_are_unknown(spark):
    exercises = frame(spark, EXERCISES, [
        {"exercise_id": 1, "name": "Row", "muscle_group": " Costas", "secondary_muscles": "costas, Bíceps,bíceps,"},
        {"exercise_id": 2, "name": "row", "muscle_group": "peito"}, {"exercise_id": 3, "name": "Walk"}])
    workouts = frame(spark, WORKOUTS, [
        {"workout_id": 1, "subject_id": 7, "workout_date": utc("2026-05-06").date()},
        {"workout_id": 2, "subject_id": 7, "workout_date": utc("2026-05-06").date(), "skipped": True}])
    sets = frame(spark, WORKOUT_SETS, [
        {"set_id": 1, "workout_id": 1, "exercise_name": "ROW", "reps": 10, "weight_kg": 5},
        {"set_id": 2, "workout_id": 1, "exercise_id": 3, "exercise_name": "row", "reps": 10},
        {"set_id": 3, "workout_id": 2, "exercise_id": 1, "exercise_name": "row", "reps": 10, "weight_kg": 5}])
    found = training.muscle_balance(workouts, sets, exercises).collect()
    assert {(str(r["week_start"]), r["muscle"], r["primary_sets"], r["secondary_sets"], float(r["volume"]))
            for r in found} == {("2026-05-04", "costas", 1, 0, 50.0), ("2026-05-04", "bíceps", 0, 1, 0.0),
                                ("2026-05-04", "unknown", 1, 0, 0.0)}


def test_erasure_takes_sets_and_calls_along_and_can_be_repeated(spark):
    rows = {"subjects": [{"subject_id": 1}, {"subject_id": 2}],
            "meals": [{"meal_id": 10, "subject_id": 1}, {"meal_id": 20, "subject_id": 2}],
            "meal_changes": [{"change_id": 1, "subject_id": 2, "meal_id": 10},
                             {"change_id": 2, "subject_id": 2, "meal_id": 20},
                             {"change_id": 3, "subject_id": 1, "meal_id": 20}],
            "workouts": [{"workout_id": 5, "subject_id": 1}],
            "workout_sets": [{"set_id": 1, "workout_id": 5}, {"set_id": 2, "workout_id": 6}]}
    tables = {name: frame(spark, TABLE_SCHEMAS[name], r) for name, r in rows.items()}
    kept = erasure.without_subjects(tables, [1, 99])
    found = {name: {r[0] for r in df.collect()} for name, df in kept.items()}
    assert found == {"subjects": {2}, "meals": {20}, "meal_changes": {2}, "workouts": set(), "workout_sets": {2}}
    again = erasure.without_subjects(kept, [1, 99])
    assert {name: df.count() for name, df in again.items()} == {name: len(ids) for name, ids in found.items()}
