"""Repairs of stored data and of what callers send, on small tables worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platewise.functions.components import connected_components
from platewise.functions.parsing import parse_time_text
from platewise.operators import alerts, body, quality, training
from platewise.plans import alerts as alert_jobs
from platewise.sources.schemas import ALERT_EVENTS, BODY_METRICS, EXERCISES, MEALS, SUBJECTS
from tests.helpers import frame, utc


def test_weights_off_by_ten_are_moved_and_others_stay(spark):
    weights = {1: 725, 2: 7.25, 3: 72.5, 4: None, 5: 0.5, 6: 300, 7: 299.99, 8: 20}
    rows = [{"measurement_id": i, "subject_id": 1, "weight_kg": w} for i, w in weights.items()]
    found = {r["measurement_id"]: r["weight_kg"] and float(r["weight_kg"])
             for r in body.repaired_weights(frame(spark, BODY_METRICS, rows)).collect()}
    assert found == {1: 72.5, 2: 72.5, 3: 72.5, 4: None, 5: 0.5, 6: 30.0, 7: 299.99, 8: 20.0}


@pytest.mark.parametrize(("text", "readable"), [
    ("2026-06-01T10:00+99:00", False), ("2026-06-01T10:00-19:30", False),
    ("2026-06-01T10:00+05:75", False), ("2026-06-01T10:00+18:00", True), ("2026-06-01T10:00Z", True)])
def test_offsets_that_do_not_exist_are_unreadable(spark, text, readable):
    row = spark.createDataFrame([(text, utc("2026-06-01T12:00:00"), "UTC")], "t string, at timestamp, z string")
    instant, ok, _ = parse_time_text(F.col("t"), F.col("at"), F.col("z"))
    found = row.select(instant.alias("instant"), ok.alias("ok")).first()
    assert found["ok"] is readable and (found["instant"] is not None) is readable


def test_a_backslash_in_a_search_term_is_an_ordinary_character(spark):
    rows = [{"exercise_id": 1, "name": "Push a\\b", "is_active": True},
            {"exercise_id": 2, "name": "Push ab", "is_active": True}]
    found = training.search_exercises(frame(spark, EXERCISES, rows), "a\\b").collect()
    assert [r["exercise_id"] for r in found] == [1]


def test_calls_of_one_instant_count_in_whichever_batch_they_come(spark):
    def call(i: int) -> dict:
        return {"event_id": i, "subject_id": 1, "seq": i, "event_date": utc("2026-05-01T00:00:00").date(),
                "nutrient": "ferro_mg", "action": "raise", "received_at": utc("2026-05-01T08:00:00")}
    first, second = (frame(spark, ALERT_EVENTS, [call(i) for i in ids]) for ids in ((1, 2), (3, 4)))
    stored, applied = alert_jobs.store_alert_snapshot(spark, alerts.replay_alerts(first), first)
    merged, _ = alert_jobs.merge_alert_calls(spark, stored, applied, second)
    assert [r["weeks_below"] for r in merged.collect()] == [4]


def test_a_repeated_meal_stays_once_in_the_clean_copy(spark):
    meal = {"meal_id": 1, "subject_id": 1, "description": "soup", "logged_at": utc("2026-05-01T08:00:00")}
    meals = frame(spark, MEALS, [meal, meal, meal | {"meal_id": 2, "meal_type": "x" * 51}])
    subjects = frame(spark, SUBJECTS, [{"subject_id": 1}])
    checked = quality.checked_rows("meals", {"meals": meals, "subjects": subjects})
    settled = quality.settled_copies("meals", checked.filter("state = 'repeated'"))
    clean = checked.unionByName(settled).filter("state = 'clean'")
    assert [r["meal_id"] for r in clean.collect()] == [1]


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "src long, dst long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
