"""Properties: rounding, name resolution against plain rules, invariance to row order and
partitioning, independence of subjects, and idempotent reruns.

Rows built inside these tests are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.functions.numeric import decimal_half_up
from platewise.operators import alerts, ingest, mutations, nutrition
from platewise.operators.meals import normalize_meals
from platewise.plans import maintenance
from platewise.sources import schemas as S
from platewise.session import new_output_path
from platewise.sources.tables import Tables
from tests.helpers import as_multiset, frame, utc


def test_half_up_rounding_and_overflow(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (0.005,), (1e6,), (None,)], "x double")
    got = [r.y for r in df.select(decimal_half_up(F.col("x"), "decimal(6,2)").alias("y")).collect()]
    assert [None if v is None else float(v) for v in got] == [2.68, -2.68, 0.01, None, None]


def test_resolve_and_flatten_equal_plain_rules(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    logs = sorted(pq.read_table(f"{tables_dir}/workout_logs.parquet").to_pylist(),
                  key=lambda r: (r["received_at"], r["log_id"]))
    catalog = pq.read_table(f"{tables_dir}/exercises.parquet").to_pylist()
    known = {}
    for c in sorted(catalog, key=lambda c: c["exercise_id"]):
        known.setdefault(c["name"].lower(), c["exercise_id"])
    first, sets = {}, []
    for log in logs:
        if log["skipped"]:
            continue
        for pos, e in enumerate(log["exercises"] or [], 1):
            name = e["nome"] or e["name"] or ""
            first.setdefault(name.lower(), name)
            for n, _ in enumerate(e["series"] or [], 1):
                sets.append((log["log_id"], pos, n, name))
    t = Tables(spark, tables_dir)
    resolved = {r.name_key: r for r in ingest.resolve_exercises(t.workout_logs, t.exercises).collect()}
    assert set(resolved) == set(first)
    for key, row in resolved.items():
        assert row.is_new == (key not in known)
        if key in known:
            assert row.exercise_id == known[key]
        else:
            assert row.name == first[key] and row.exercise_id not in {c["exercise_id"] for c in catalog}
    flat = ingest.flatten_sets(t.workout_logs, t.exercises).collect()
    assert sorted((r.workout_id, r.exercise_pos, r.set_number, r.exercise_name) for r in flat) == sorted(sets)
    assert all(r.exercise_id == resolved[r.exercise_name.lower()].exercise_id for r in flat)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=1000))
def test_daily_summary_ignores_row_order_and_partitioning(spark, data_root, partitions, seed):
    t = Tables(spark, f"{data_root}/odd")
    base = nutrition.daily_summary(t.meals, t.day_notes, t.subjects, "2026-06-01", "2026-06-30")
    shuffled = t.meals.orderBy(F.rand(seed)).repartition(partitions)
    again = nutrition.daily_summary(shuffled, t.day_notes, t.subjects, "2026-06-01", "2026-06-30")
    assert as_multiset(again.collect(), again.columns) == as_multiset(base.collect(), base.columns)


def test_adding_a_subject_changes_no_other(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    before = nutrition.daily_macros(t.meals, t.subjects, "2026-06-01", "2026-06-30")
    # A made-up subject with one made-up meal.
    extra = frame(spark, S.MEALS, [{"meal_id": -1, "subject_id": -7, "logged_at": utc("2026-06-05T12:00:00"),
                                    "meal_time": utc("2026-06-05T12:00:00"), "description": "x",
                                    "calories": 500}])
    after = nutrition.daily_macros(t.meals.unionByName(extra), t.subjects, "2026-06-01", "2026-06-30")
    assert as_multiset(after.filter("subject_id <> -7").collect(), after.columns) == \
        as_multiset(before.collect(), before.columns)
    assert after.filter("subject_id = -7").count() == 30


def test_seeds_and_merges_are_idempotent(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    t = Tables(spark, tables_dir)
    seeds = ingest.seed_default_plans(t.subjects, t.training_plans)
    as_plans = seeds.select(F.lit(0).cast("long").alias("plan_id"), "subject_id",
                            F.lit(None).cast("timestamp").alias("created_at"), "days_per_week_min",
                            "days_per_week_max", "split_type", "cardio_days", "is_active",
                            F.lit(None).cast("string").alias("notes"))
    assert ingest.seed_default_plans(t.subjects, t.training_plans.unionByName(as_plans)).count() == 0
    catalog = ingest.seed_exercise_catalog(t.exercises)
    assert as_multiset(ingest.seed_exercise_catalog(catalog).collect()) == as_multiset(catalog.collect())
    once = mutations.upsert_daily_summary(t.daily_summaries, t.meals, t.day_notes, t.subjects)
    twice = mutations.upsert_daily_summary(once, t.meals, t.day_notes, t.subjects)
    assert as_multiset(twice.collect()) == as_multiset(once.collect())
    snapshot = alerts.replay_alerts(t.alert_events)
    empty = t.alert_events.limit(0)
    assert as_multiset(alerts.apply_alert_batch(snapshot, empty).collect()) == as_multiset(snapshot.collect())


def test_meal_ingest_rerun_adds_nothing(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    appended = new_output_path(spark, "meals_appended_test")
    first = maintenance.ingest_meals(spark, tables_dir, appended)
    assert first.count() > 0
    assert maintenance.ingest_meals(spark, tables_dir, appended).count() == 0


def test_local_day_follows_clock_changes(spark):
    subjects = frame(spark, S.SUBJECTS, [{"subject_id": 1, "handle": "a", "time_zone": "Europe/Lisbon",
                                          "signed_up_at": utc("2025-01-01T00:00:00")}])
    # 23:30 UTC is the next day in Lisbon in summer (UTC+1) but the same day in winter (UTC+0).
    meals = frame(spark, S.MEALS, [
        {"meal_id": 1, "subject_id": 1, "logged_at": utc("2026-03-28T23:30:00"),
         "meal_time": utc("2026-03-28T23:30:00"), "description": "x"},
        {"meal_id": 2, "subject_id": 1, "logged_at": utc("2026-03-29T23:30:00"),
         "meal_time": utc("2026-03-29T23:30:00"), "description": "x"}])
    days = {r.meal_id: r.effective_day for r in normalize_meals(meals, subjects).collect()}
    assert days == {1: dt.date(2026, 3, 28), 2: dt.date(2026, 3, 30)}


def test_large_dimension_falls_back_to_shuffle_join(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    expected = nutrition.daily_macros(t.meals, t.subjects, "2026-06-01", "2026-06-30")
    want = as_multiset(expected.collect(), expected.columns)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = nutrition.daily_macros(t.meals, t.subjects, "2026-06-01", "2026-06-30")
        text = got._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in text
        assert as_multiset(got.collect(), got.columns) == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_merging_the_same_alert_calls_again_changes_nothing(spark, data_root):
    from platewise.plans import alerts as alert_jobs
    events = Tables(spark, f"{data_root}/sf0.01").alert_events
    late = events.filter(F.col("received_at") >= F.lit(utc("2026-04-01T00:00:00")))
    early = events.filter(F.col("received_at") < F.lit(utc("2026-04-01T00:00:00")))
    stored, applied = alert_jobs.store_alert_snapshot(spark, alerts.replay_alerts(early), early)
    once, applied = alert_jobs.merge_alert_calls(spark, stored, applied, late)
    twice, applied = alert_jobs.merge_alert_calls(spark, once, applied, late)
    assert applied.count() == events.select("event_id").distinct().count()
    assert as_multiset(twice.collect()) == as_multiset(once.collect())
    assert as_multiset(once.collect()) == as_multiset(alert_jobs.apply_alert_events(
        spark, f"{data_root}/sf0.01").collect())


def test_patching_twice_equals_patching_once(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    once = ingest.patch_meals(t.meals, t.meal_changes, t.subjects)
    twice = ingest.patch_meals(once, t.meal_changes, t.subjects)
    assert as_multiset(twice.collect()) == as_multiset(once.collect())


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")

    def run():
        macros = nutrition.daily_macros(t.meals, t.subjects, "2026-03-25", "2026-04-02")
        listed = nutrition.list_meals(t.meals, t.subjects, "2026-03-25", "2026-04-02")
        added = ingest.ingest_meals(t.meal_changes, t.subjects, t.meals)
        return [as_multiset(df.collect(), df.columns) for df in (macros, listed, added)]

    utc_results = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == utc_results
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
