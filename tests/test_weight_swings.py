"""Changes of weight are split by salt and carbs; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from platewise.operators.body import split_by_water, weight_changes
from platewise.sources.schemas import BODY_METRICS, MEALS, SUBJECTS
from tests.helpers import frame

DAY = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_a_known_relation_is_found_again(spark):
    choose = random.Random(1)
    changes = [(1, (DAY + dt.timedelta(n)).date(), DAY.date(), choose.uniform(-900, 900), choose.uniform(-80, 80))
               for n in range(1, 40)]
    rows = [(*r, 0.5 * (r[1] - r[2]).days + 0.01 * r[3] - 0.02 * r[4]) for r in changes]
    df = spark.createDataFrame(
        rows, "subject_id long, day date, previous_day date, sodium_change double, carbs_change double, change_kg double")
    first = split_by_water(df).first()
    assert (first.a, first.b, first.c) == pytest.approx((0.5, 0.01, -0.02))
    assert first.water_kg + first.other_kg == pytest.approx(rows[0][5])
    for few in (df.limit(2), df.limit(0), df.withColumn("carbs_change", df.sodium_change * 2)):
        assert all(r.a is r.water_kg is r.other_kg is None for r in split_by_water(few).collect())


def test_only_weighings_with_meals_before_both_count(spark):
    def meal(i, day, sodium, carbs):
        return {"meal_id": i, "subject_id": 1, "meal_time": DAY + dt.timedelta(day), "logged_at": DAY,
                "sodium_mg": sodium, "carbs_g": carbs}

    meals = frame(spark, MEALS, [meal(1, 0, 100, 10), meal(1, 0, 100, 10), meal(2, 1, 300, None), meal(3, 9, 50, 40),
                                 meal(4, 19, 50, None)])
    weights = frame(spark, BODY_METRICS, [
        {"measurement_id": i, "subject_id": 1, "measurement_date": (DAY + dt.timedelta(day)).date(), "weight_kg": kg}
        for i, day, kg in [(1, 2, 70), (2, 10, 7.15), (3, 10, None), (4, 20, 72)]])
    found = [tuple(r) for r in weight_changes(weights, meals, frame(spark, SUBJECTS, [{"subject_id": 1}])).collect()]
    assert [(str(r[1]), str(r[2]), float(r[3]), *r[4:]) for r in found] == [
        ("2026-03-11", "2026-03-03", 1.5, -150.0, 30.0)]
