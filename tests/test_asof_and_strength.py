"""The as-of join, relative strength and the merged catalog, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from platewise.functions.asof import latest_before
from platewise.operators import catalog
from platewise.operators.training import relative_strength
from platewise.sources.schemas import BODY_METRICS, EXERCISES, WORKOUT_SETS, WORKOUTS
from tests.helpers import frame

DAY = dt.date(2024, 1, 1)


def test_asof_join_equals_brute_force(spark):
    choose = random.Random(3)
    facts = {(k, DAY + dt.timedelta(choose.randrange(900))): choose.random() for k in (1, 2, 2, 2) for _ in range(12)}
    probes = [(choose.choice([1, 2, 3, None]), DAY + dt.timedelta(choose.randrange(-50, 1000)), i) for i in range(200)]
    got = latest_before(spark.createDataFrame(probes, "k int, day date, probe_id int"),
                        spark.createDataFrame([(*k, v) for k, v in facts.items()], "k int, day date, v double"),
                        ["k"], "day").collect()
    want = {}
    for key, day, i in probes:
        known = [(d, v) for (k, d), v in facts.items() if k == key and d <= day]
        want[i] = max(known, default=None)
    assert len(got) == len(probes)
    assert {r.probe_id: r.latest and tuple(r.latest) for r in got} == want


def test_strength_is_relative_to_the_weight_at_the_time(spark):
    def day(n):
        return DAY + dt.timedelta(n)

    weights = frame(spark, BODY_METRICS, [
        {"measurement_id": 1, "subject_id": 1, "measurement_date": day(10), "weight_kg": 80},
        {"measurement_id": 2, "subject_id": 1, "measurement_date": day(200), "weight_kg": 8},  # 80, off by ten
        {"measurement_id": 3, "subject_id": 1, "measurement_date": day(300), "weight_kg": 50},
        {"measurement_id": 4, "subject_id": 2, "measurement_date": day(0), "weight_kg": 100}])
    sessions = frame(spark, WORKOUTS, [
        {"workout_id": 1, "subject_id": 1, "workout_date": day(5)},
        {"workout_id": 2, "subject_id": 1, "workout_date": day(250)},
        {"workout_id": 3, "subject_id": 1, "workout_date": day(301), "skipped": False},
        {"workout_id": 4, "subject_id": 2, "workout_date": day(400)},
        {"workout_id": 5, "subject_id": 2, "workout_date": day(400), "skipped": True}])
    sets = frame(spark, WORKOUT_SETS, [
        {"set_id": i, "workout_id": w, "exercise_id": e, "weight_kg": kg} for i, w, e, kg in [
            (1, 1, 7, 200), (2, 2, 7, 100), (3, 3, 7, 62.5), (4, 3, 7, 62.5), (5, 4, 7, 125), (6, 5, 7, 300),
            (7, 4, 8, 0.005 + 0.005), (8, 99, 7, 900), (9, 4, None, 900)]])
    got = {tuple(r)[:3] + tuple(r)[3:] for r in relative_strength(sessions, sets, weights).collect()}
    assert got == {
        (1, 7, day(250), Decimal("100.00"), Decimal("80.00"), Decimal("1.2500"), 1, 2),
        (2, 7, day(400), Decimal("125.00"), Decimal("100.00"), Decimal("1.2500"), 1, 2),
        (2, 8, day(400), Decimal("0.01"), Decimal("100.00"), Decimal("0.0001"), 1, 1)}


def test_entries_with_the_same_name_merge(spark):
    entries = frame(spark, EXERCISES, [
        {"exercise_id": 2, "name": "Bench Press", "is_active": False},
        {"exercise_id": 5, "name": " bench \u00a0press", "equipment": "bar", "is_active": True},
        {"exercise_id": 7, "name": "BENCH PRESS", "equipment": "machine", "muscle_group": "chest"},
        {"exercise_id": 8, "name": "Bénch press"}, {"exercise_id": 9}, {"exercise_id": 10}])
    merged = catalog.merged_entries(entries)
    assert {r.exercise_id: r.merged_into for r in merged.collect()} == {2: 2, 5: 2, 7: 2, 8: 8, 9: 9, 10: 10}
    kept = catalog.merged_catalog(entries, merged)
    bench = kept.filter("exercise_id = 2").first()
    assert (bench.name, bench.equipment, bench.muscle_group, bench.is_active) == ("Bench Press", "bar", "chest", True)
    assert sorted(catalog.merged_catalog(kept, catalog.merged_entries(kept)).collect(), key=str) == sorted(
        kept.collect(), key=str)
    sets = frame(spark, WORKOUT_SETS, [
        {"set_id": 1, "exercise_id": 7, "exercise_name": "other"}, {"set_id": 1, "exercise_id": 7, "exercise_name": "other"},
        {"set_id": 2, "exercise_name": "bench  press "}, {"set_id": 3, "exercise_id": 99, "exercise_name": "rowing"},
        {"set_id": 4, "exercise_id": 9, "exercise_name": "bench press"}, {"set_id": 5}])
    linked = catalog.relinked_sets(sets, merged, kept).collect()
    assert sorted((r.set_id, r.stored_exercise_id, r.exercise_id, r.catalog_name) for r in linked) == [
        (1, 7, 2, "Bench Press"), (2, None, 2, "Bench Press"), (3, 99, 99, None), (4, 9, 9, None), (5, None, None, None)]
