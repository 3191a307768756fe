"""Hand-computed cases, on both sides of every threshold.

Every meal, measurement, session and call below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from platewise.operators import alerts, body, ingest, mutations, nutrition, training
from platewise.sources import schemas as S
from tests.helpers import frame, utc

D = dt.date


@pytest.fixture(scope="module")
def subjects(spark):
    return frame(spark, S.SUBJECTS, [{"subject_id": 1, "handle": "a", "time_zone": None,
                                      "signed_up_at": utc("2025-01-01T00:00:00")}])


def meal(meal_id, when, kcal=None, protein=None, carbs=None, fat=None, fiber=None, sodium=None,
         on_plan=False, logged=None, subject=1, **extra):
    row = {"meal_id": meal_id, "subject_id": subject, "meal_time": utc(when) if when else None,
           "logged_at": utc(logged) if logged else (utc(when) if when else None),
           "description": "x", "is_on_plan": on_plan, "calories": kcal, "protein_g": protein,
           "carbs_g": carbs, "fat_g": fat, "fiber_g": fiber, "sodium_mg": sodium}
    row.update(extra)
    return row


@pytest.fixture(scope="module")
def three_meals(spark):
    # A Monday (2026-06-08): 07:00, 12:00 and 14:00 in Lisbon, all off plan, 1451 kcal.
    rows = [meal(1, "2026-06-08T06:00:00", 453, 27.5, 14.5, 28.3, 0.8, 592),
            meal(2, "2026-06-08T11:00:00", 798, 30, 100, 28, 5, 1800),
            meal(3, "2026-06-08T13:00:00", 200, 3.5, 35, 5, 0, 50)]
    return frame(spark, S.MEALS, rows)


def test_daily_macros_three_meals(three_meals, subjects):
    row = nutrition.daily_macros(three_meals, subjects, "2026-06-08", "2026-06-08").first()
    assert row.meals == 3 and float(row.calories) == 1451
    pct = [round(row.pct_calories), round(row.pct_protein), round(row.pct_carbs),
           round(row.pct_fat), round(row.pct_fiber)]
    assert pct == [84, 36, 102, 115, 18]


def test_protein_distribution_three_meals(three_meals, subjects):
    row = nutrition.protein_distribution(three_meals, subjects, "2026-06-08", "2026-06-08").first()
    assert row.qualifying_meals == 2 and row.meals_30g == 1
    assert math.isclose(row.longest_gap_h, 23 + 59 / 60 - 12)
    assert [q.local_time for q in row.qualifying] == [dt.datetime(2026, 6, 8, 7), dt.datetime(2026, 6, 8, 12)]


def test_underreported_ok_and_weekday(three_meals, subjects):
    rows = {r.day: r for r in nutrition.underreported_days(three_meals, subjects, "2026-06-08", 1).collect()}
    r = rows[D(2026, 6, 8)]
    assert (r.status, r.meals, float(r.total_kcal), r.span_h, r.flags) == ("ok", 3, 1451.0, 7.0, [])
    ww = nutrition.weekday_weekend(three_meals, subjects, "2026-06-08", 1).first()
    assert ww.wd_calories == 1451 and ww.we_calories is None and ww.kcal_gap_pct is None


def test_daily_summary_adherence_and_sodium_basis(three_meals, subjects, spark):
    notes = frame(spark, S.DAY_NOTES, [])
    row = nutrition.daily_summary(three_meals, notes, subjects, "2026-06-08", "2026-06-08").first()
    assert row.adherence_pct == 0 and row.meals_total == 3
    pre = body.pre_weigh_intake(three_meals, subjects, "2026-06-09", "2026-06-09").first()
    assert round(pre.mean_sodium_mg) == 814 and round(pre.mean_carbs_g, 1) == 49.8
    assert round(pre.mean_kcal) == 484 and pre.sodium_above is False


def test_local_day_and_untimed_meals(spark, subjects):
    rows = [meal(1, "2026-06-08T23:30:00", 100),
            meal(2, None, 200, logged="2026-06-08T10:00:00")]
    meals = frame(spark, S.MEALS, rows)
    macros = {r.day: r.meals for r in nutrition.daily_macros(meals, subjects, "2026-06-08", "2026-06-09").collect()}
    assert macros == {D(2026, 6, 8): 1, D(2026, 6, 9): 1}
    listed = nutrition.list_meals(meals, subjects, "2026-06-08", "2026-06-09").collect()
    assert [(r.meal_id, r.strict_day) for r in listed] == [(1, D(2026, 6, 9))]


def test_protein_gap_edges(spark, subjects):
    small = frame(spark, S.MEALS, [meal(1, "2026-06-08T11:00:00", protein=5.0)])
    r = nutrition.protein_distribution(small, subjects, "2026-06-08", "2026-06-08").first()
    assert float(r.total_protein_g) == 5.0 and math.isclose(r.longest_gap_h, 17 + 59 / 60)
    early = frame(spark, S.MEALS, [meal(1, "2026-06-08T03:00:00", protein=20)])  # 04:00 local
    r = nutrition.protein_distribution(early, subjects, "2026-06-08", "2026-06-08").first()
    assert math.isclose(r.longest_gap_h, 23 + 59 / 60 - 4)


def test_underreported_thresholds(spark, subjects):
    exact = frame(spark, S.MEALS, [meal(1, "2026-06-08T07:00:00", 452), meal(2, "2026-06-08T10:00:00", 450),
                                   meal(3, "2026-06-08T13:00:00", 450)])
    r = nutrition.underreported_days(exact, subjects, "2026-06-08", 1).first()
    assert r.status == "ok" and r.flags == []
    one = frame(spark, S.MEALS, [meal(1, "2026-06-08T07:00:00", 400)])
    r = nutrition.underreported_days(one, subjects, "2026-06-08", 2).orderBy("day").collect()
    assert r[0].status == "missing" and r[0].flags == [] and r[0].span_h is None
    assert r[1].status == "suspect" and r[1].flags == ["kcal_baixa", "poucas_refeicoes", "janela_curta"]


def test_adherence_truncates(spark, subjects):
    meals = frame(spark, S.MEALS, [meal(1, "2026-06-08T07:00:00", on_plan=True),
                                   meal(2, "2026-06-08T08:00:00", on_plan=True),
                                   meal(3, "2026-06-08T09:00:00", on_plan=None)])
    r = nutrition.daily_summary(meals, frame(spark, S.DAY_NOTES, []), subjects,
                                "2026-06-08", "2026-06-08").first()
    assert r.adherence_pct == 66 and r.meals_on_plan == 2


def test_escalation_levels(spark):
    df = spark.createDataFrame([(w, t) for t, ws in ((2, range(1, 5)), (6, range(5, 9))) for w in ws],
                               "w int, t int")
    got = [r.level for r in df.select(alerts.escalation_level(F.col("w"), F.col("t")).alias("level")).collect()]
    assert got == ["sugestao", "red_flag", "red_flag", "encaminhar",
                   "reforco", "red_flag", "red_flag", "encaminhar"]


def test_replay_resolve_first(spark):
    actions = ["resolve", "raise", "raise", "resolve", "raise"]
    events = frame(spark, S.ALERT_EVENTS, [
        {"event_id": i, "subject_id": 1, "seq": i, "event_date": D(2026, 1, i), "nutrient": "zinco_mg",
         "action": a, "received_at": utc("2026-01-10T00:00:00")} for i, a in enumerate(actions, 1)])
    eps = {r.episode: r for r in alerts.replay_alerts(events).collect()}
    assert (eps[1].weeks_below, eps[1].is_active, eps[1].resolved_at) == (2, False, D(2026, 1, 4))
    assert (eps[2].weeks_below, eps[2].is_active, eps[2].first_flagged_at) == (1, True, D(2026, 1, 5))


def test_alert_report_is_complete_json(spark):
    calls = [(1, 1, D(2026, 6, 7), "sodio_mg", "raise", None), (1, 2, D(2026, 6, 14), "sodio_mg", "raise", "less ham"),
             (1, 3, D(2026, 5, 1), "outro_mg", "raise", None), (1, 4, D(2026, 6, 10), "outro_mg", "resolve", None),
             (1, 5, D(2026, 3, 1), "ferro_mg", "raise", None), (1, 6, D(2026, 4, 1), "ferro_mg", "resolve", None),
             (2, 1, D(2026, 3, 1), "ferro_mg", "resolve", None), (3, 1, D(2026, 7, 1), "ferro_mg", "raise", None)]
    events = frame(spark, S.ALERT_EVENTS, [
        {"event_id": i, "subject_id": s, "seq": n, "event_date": d, "nutrient": k, "action": a, "suggestion": t,
         "received_at": utc("2026-07-02T00:00:00")} for i, (s, n, d, k, a, t) in enumerate(calls)])
    found = {r.subject_id: json.loads(r.report) for r in alerts.alert_report(events, "2026-06-30").collect()}
    assert set(found) == {1, 2}  # the third subject has no call yet
    assert found[2] == {"alertas_ativos": [], "alertas_resolvidos_recentes": []}
    threshold = alerts.DEFAULT_THRESHOLDS["sodio_mg"]
    assert found[1]["alertas_ativos"] == [{
        "nutrient": "sodio_mg", "weeks_below": 2, "escalation_threshold": threshold,
        "escalation_level": "red_flag" if threshold == 2 else "reforco", "last_suggestion": "less ham",
        "first_flagged_at": "2026-06-07", "last_reviewed_at": "2026-06-14"}]
    assert [(e["nutrient"], e["episode"], e["weeks_below"], e["resolved_at"])
            for e in found[1]["alertas_resolvidos_recentes"]] == [("outro_mg", 1, 1, "2026-06-10")]


def test_measurement_reminders_boundary(spark, subjects):
    more = subjects.unionByName(frame(spark, S.SUBJECTS, [
        {"subject_id": 2, "handle": "b", "signed_up_at": utc("2025-01-01T00:00:00")},
        {"subject_id": 3, "handle": "c", "signed_up_at": utc("2025-01-01T00:00:00")}]))
    bm = frame(spark, S.BODY_METRICS, [
        {"measurement_id": 1, "subject_id": 1, "measured_at": utc("2026-06-23T08:00:00"),
         "measurement_date": D(2026, 6, 23)},
        {"measurement_id": 2, "subject_id": 2, "measured_at": utc("2026-06-22T08:00:00"),
         "measurement_date": D(2026, 6, 22), "weight_kg": 80}])
    got = {r.subject_id: r.status for r in body.measurement_reminders(more, bm, "2026-06-30").collect()}
    assert got == {1: "fine", 2: "overdue", 3: "never"}


def test_moving_average_minimum_counts(spark):
    bm = frame(spark, S.BODY_METRICS, [
        {"measurement_id": 1, "subject_id": 1, "measured_at": utc("2026-06-29T08:00:00"),
         "measurement_date": D(2026, 6, 29), "weight_kg": 80},
        {"measurement_id": 2, "subject_id": 1, "measured_at": utc("2026-06-30T08:00:00"),
         "measurement_date": D(2026, 6, 30), "weight_kg": 81}])
    r = body.weight_moving_averages(bm, "2026-06-30", "2026-06-30").first()
    assert r.avg_7d == 80.5 and r.avg_14d is None and (r.n_7d, r.n_14d) == (2, 2)
    asof = body.weight_asof(bm, "2026-06-30", "2026-06-30").first()
    assert (asof.weight_date, float(asof.weight_kg), asof.prev_date) == (D(2026, 6, 30), 81.0, D(2026, 6, 29))


def _sessions(spark, rows):
    return frame(spark, S.WORKOUTS, [dict(subject_id=1, **r) for r in rows])


def test_training_adherence_ppl(spark):
    plans = frame(spark, S.TRAINING_PLANS, [{"plan_id": 1, "subject_id": 1, "days_per_week_min": 3,
                                             "days_per_week_max": 4, "split_type": "PPL", "is_active": True}])
    w = _sessions(spark, [{"workout_id": 1, "workout_date": D(2026, 6, 29), "split_day": "push"},
                          {"workout_id": 2, "workout_date": D(2026, 6, 30), "split_day": "cardio"}])
    r = training.training_adherence(w, plans, "2026-06-30", 1).first()
    assert round(r.adherence_pct, 1) == 66.7 and r.groups_missed == ["legs", "pull"]
    assert r.groups_trained == ["cardio", "push"]


def _sets(spark, rows):
    return frame(spark, S.WORKOUT_SETS, rows)


def test_progression_and_plateau(spark):
    w = _sessions(spark, [{"workout_id": i, "workout_date": d} for i, d in
                          [(1, D(2026, 6, 1)), (2, D(2026, 6, 8)), (3, D(2026, 6, 15))]])
    sets = _sets(spark, [
        {"set_id": 1, "workout_id": 3, "exercise_name": "Agachamento", "weight_kg": 100, "reps": 3},
        {"set_id": 2, "workout_id": 3, "exercise_name": "agachamento", "weight_kg": 60, "reps": 12},
        {"set_id": 3, "workout_id": 1, "exercise_name": "Agachamento", "weight_kg": 100, "reps": 5}])
    top = training.exercise_progression(w, sets, "agach").orderBy("rank").first()
    assert (float(top.max_weight_kg), top.max_reps, top.week_start) == (100.0, 12, D(2026, 6, 15))
    plateau = training.plateau_detection(w, sets, "agach").first()
    assert plateau.plateau is True and plateau.previous_week == D(2026, 6, 1)


@pytest.mark.parametrize("loads,expected", [((80, 80), True), ((75, 80), False),
                                            ((None, None), True), ((80,), False)])
def test_plateau_cases(spark, loads, expected):
    w = _sessions(spark, [{"workout_id": 1, "workout_date": D(2026, 6, 22)},
                          {"workout_id": 2, "workout_date": D(2026, 6, 8)}])
    sets = _sets(spark, [{"set_id": i, "workout_id": i, "exercise_name": "agach", "weight_kg": kg}
                         for i, kg in enumerate(loads, 1)])
    assert training.plateau_detection(w, sets, "agach").first().plateau is expected


def test_patch_cannot_clear(spark, subjects):
    meals = frame(spark, S.MEALS, [meal(1, "2026-06-08T06:00:00", 453, 27.5, notes="keep")])
    changes = frame(spark, S.MEAL_CHANGES, [
        {"change_id": 1, "subject_id": 1, "seq": 1, "op": "patch", "meal_id": 1,
         "received_at": utc("2026-06-08T07:00:00"), "protein_g": 0.0, "notes": None}])
    r = ingest.patch_meals(meals, changes, subjects).first()
    assert float(r.protein_g) == 0.0 and r.notes == "keep" and float(r.calories) == 453


def test_skipped_session_has_no_sets(spark, subjects):
    logs = frame(spark, S.WORKOUT_LOGS, [
        {"log_id": 1, "subject_id": 1, "received_at": utc("2026-06-08T07:00:00"), "skipped": True,
         "exercises": [("Supino", None, None, None, None, [(10, 50.0, 8.0, None)])]}])
    exercises = frame(spark, S.EXERCISES, [])
    assert ingest.flatten_sets(logs, exercises).count() == 0
    header = ingest.ingest_workouts(logs, subjects).first()
    assert (header.exercise_count, header.set_count, header.workout_date) == (0, 0, D(2026, 6, 8))


def test_upsert_refreshes_only_five_columns(spark, subjects, three_meals):
    stored = frame(spark, S.DAILY_SUMMARIES, [
        {"summary_id": 7, "subject_id": 1, "summary_date": D(2026, 6, 8),
         "created_at": utc("2026-06-08T20:00:00"), "total_calories": 1, "total_carbs_g": 2,
         "meals_total": 9, "report_text": "kept"}])
    notes = frame(spark, S.DAY_NOTES, [])
    up = mutations.upsert_daily_summary(stored, three_meals, notes, subjects).first()
    assert float(up.total_calories) == 1451 and float(up.total_carbs_g) == 2 and up.meals_total == 9
    assert up.summary_id == 7 and up.report_text == "kept" and up.adherence_pct == 0
    rebuilt = mutations.rebuild_daily_summaries(stored, three_meals, notes, subjects).first()
    assert float(rebuilt.total_carbs_g) == 149.5 and rebuilt.meals_total == 3 and rebuilt.report_text == "kept"


def test_overridable_defaults(spark, three_meals, subjects):
    row = nutrition.daily_macros(three_meals, subjects, "2026-06-08", "2026-06-08",
                                 targets={"calories": 1451}).first()
    assert math.isclose(row.pct_calories, 100.0)
    day = body.pre_weigh_intake(three_meals, subjects, "2026-06-09", "2026-06-09", basis="day").first()
    assert day.mean_sodium_mg == 2442 and day.sodium_above is True
    strict = nutrition.underreported_days(three_meals, subjects, "2026-06-08", 1, low_kcal=1500).first()
    assert strict.flags == ["kcal_baixa"]
    events = frame(spark, S.ALERT_EVENTS, [
        {"event_id": i, "subject_id": 1, "seq": i, "event_date": D(2026, 1, i), "nutrient": "zinco_mg",
         "action": "raise", "received_at": utc("2026-01-10T00:00:00")} for i in (1, 2)])
    ep = alerts.replay_alerts(events, thresholds={"zinco_mg": 4}).first()
    assert (ep.escalation_threshold, ep.escalation_level) == (4, "reforco")


def test_retrospective_ending_any_day(spark):
    stored = frame(spark, S.DAILY_SUMMARIES, [
        {"summary_id": i, "subject_id": 1, "summary_date": D(2026, 6, d), "created_at": utc("2026-06-30T00:00:00"),
         "total_calories": kcal, "trained": d % 2 == 0}
        for i, (d, kcal) in enumerate([(3, 1000), (4, 2000), (10, None), (11, 500)], 1)])
    r = nutrition.retrospective_ending(stored, "2026-06-10").first()
    assert (r.week_end, r.days_present, r.mean_calories, r.days_trained) == (D(2026, 6, 10), 2, 1000.0, 2)


def test_custom_split_groups(spark):
    plans = frame(spark, S.TRAINING_PLANS, [{"plan_id": 1, "subject_id": 1, "days_per_week_min": 2,
                                             "days_per_week_max": 3, "split_type": "ABC", "is_active": True}])
    w = _sessions(spark, [{"workout_id": 1, "workout_date": D(2026, 6, 29), "split_day": "A"}])
    r = training.training_adherence(w, plans, "2026-06-30", 1, split_groups={"ABC": ["A", "B", "C"]}).first()
    assert r.groups_missed == ["B", "C"] and r.adherence_pct == 50.0
