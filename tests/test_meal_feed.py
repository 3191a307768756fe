"""Additions and corrections in one order, compared with a plain replay of every call."""

from __future__ import annotations

import copy
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from platewise.operators import feed, ingest, mutations
from platewise.operators.ingest import EDITABLE, NUMBER_TYPES, TEXT_LIMITS
from platewise.plans import maintenance
from platewise.plans.common import write_snapshot
from platewise.session import new_output_path
from platewise.sources.schemas import DAILY_SUMMARIES, DAY_NOTES, MEAL_CHANGES, MEALS, SUBJECTS
from platewise.sources.tables import Tables
from tests.helpers import frame, utc
from tests.test_bruteforce import expected_time, fits


def rounded(name, value):
    if name not in NUMBER_TYPES or value is None:
        return value
    return Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def replay(tables_dir):
    """Meals as first stored, final meals, and the ids and days that calls touched."""
    def read(name):
        return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()

    zones = {r["subject_id"]: r["time_zone"] for r in read("subjects")}
    before = {r["meal_id"]: r for r in read("meals")}
    meals, touched = copy.deepcopy(before), set()
    calls = {c["change_id"]: c for c in read("meal_changes")}
    for c in sorted(calls.values(), key=lambda c: (c["seq"], c["change_id"])):
        meal = meals.get(c["meal_id"])
        sent = bool((c["time_text"] or "").strip())
        owner = c["subject_id"] if c["op"] == "add" else meal and meal["subject_id"]
        when = expected_time(c["time_text"], c["received_at"], zones.get(owner) or "Europe/Lisbon")
        valid = when is not False and all(fits(c[k], t) for k, t in NUMBER_TYPES.items())
        if c["op"] == "add":
            if (meal is None and valid and c["description"] is not None
                    and all(len(c[k] or "") <= n for k, n in TEXT_LIMITS.items())):
                meals[c["meal_id"]] = {**{f: rounded(f, c[f]) for f in EDITABLE}, "meal_id": c["meal_id"],
                                       "subject_id": owner, "logged_at": c["received_at"], "meal_time": when}
                touched.add(c["meal_id"])
        elif meal is not None and valid and (sent or any(c[f] is not None for f in EDITABLE)):
            meal.update({f: rounded(f, c[f]) for f in EDITABLE if c[f] is not None})
            if sent:
                meal["meal_time"] = when
            touched.add(c["meal_id"])

    def day(meal):
        return meal["subject_id"], (meal["meal_time"] or meal["logged_at"]).astimezone(
            ZoneInfo(zones.get(meal["subject_id"]) or "Europe/Lisbon")).date()

    days = {day(table[i]) for i in touched for table in (before, meals) if i in table}
    totals = defaultdict(lambda: [0] * 6)
    for k, table in enumerate((before, meals)):
        for meal in table.values():
            if day(meal) in days:
                for j, value in enumerate((1, meal["calories"] or 0, meal["protein_g"] or 0)):
                    totals[day(meal)][2 * j + k] += value
    return {(*d, *totals[d]) for d in days}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_the_feed_equals_a_replay_call_by_call(spark, data_root, scale):
    found = maintenance.apply_meal_feed(spark, f"{data_root}/{scale}").collect()
    assert {tuple(r) for r in found} == replay(f"{data_root}/{scale}")
    assert len(found) == len({(r["subject_id"], r["day"]) for r in found})


def test_a_correction_counts_only_after_its_meal_exists(spark):
    at = utc("2026-03-01T12:00:00")
    call = dict(subject_id=1, received_at=at, meal_id=10)
    rows = [dict(call, change_id=1, seq=1, op="patch", calories=1.0),
            dict(call, change_id=2, seq=2, op="add", description="soup", calories=2.0),
            dict(call, change_id=3, seq=3, op="add", description="bread", calories=3.0),
            dict(call, change_id=4, seq=4, op="patch", time_text="2026-03-02T08:00"),
            dict(call, change_id=5, seq=5, op="patch", time_text="25:61", calories=9.0),
            dict(call, change_id=6, seq=6, op="patch", meal_id=11, time_text="2026-03-04T08:00")]
    tables = {
        "subjects": frame(spark, SUBJECTS, [dict(subject_id=1, handle="a", time_zone="UTC", signed_up_at=at)]),
        "meals": frame(spark, MEALS, [dict(meal_id=11, subject_id=1, logged_at=at, description="tea", calories=5)]),
        "meal_changes": frame(spark, MEAL_CHANGES, rows),
        "day_notes": frame(spark, DAY_NOTES, []),
        "daily_summaries": frame(spark, DAILY_SUMMARIES, [
            dict(summary_id=7, subject_id=1, summary_date=dt.date(2026, 3, 1), created_at=at, total_calories=5, meals_total=1),
            dict(summary_id=8, subject_id=1, summary_date=dt.date(2026, 3, 9), created_at=at, total_calories=77)])}
    folder = new_output_path(spark, "test_tables")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    found = {r["day"].day: (r["meals_before"], r["meals_after"], float(r["calories_after"]))
             for r in maintenance.apply_meal_feed(spark, folder).collect()}
    assert found == {1: (1, 0, 0.0), 2: (0, 1, 2.0), 4: (0, 1, 5.0)}

    t = Tables(spark, folder)
    adds = write_snapshot(spark, ingest.classify_meal_adds(t.meal_changes, t.subjects, t.meals), "test_adds")
    added = write_snapshot(spark, feed.first_adds(adds), "test_added")
    patches = write_snapshot(spark, feed.patches_in_order(t.meal_changes, t.meals, added, t.subjects), "test_patches")
    assert {r["change_id"]: r["outcome"] for r in patches.collect()} == {
        1: "not_found", 4: "updated", 5: "rejected", 6: "updated"}
    assert [(r["change_id"], r["reasons"]) for r in feed.rejected_calls(adds, patches).collect()] == [
        (5, ["unreadable_time"])]
    folded = write_snapshot(spark, ingest.folded_patches(patches), "test_corrections")
    final = write_snapshot(spark, feed.final_meals(t.meals, added, folded), "test_meals")
    days = write_snapshot(spark, feed.touched_days(t.meals, final, added, folded, t.subjects), "test_days")
    summaries = {r["summary_date"].day: (r["total_calories"], r["meals_total"]) for r in mutations.refresh_summaries(
        t.daily_summaries, days, feed.totals_on(days, final, t.subjects), t.day_notes).collect()}
    assert summaries == {1: (0, 0), 2: (2, 1), 4: (5, 1), 9: (77, None)}
