"""Jobs without a SQL statement, checked against plain Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.functions.windows import row_number_within, running_total
from platewise.plans import alerts as alert_jobs
from platewise.plans import insights, maintenance

THRESHOLDS = {"zinco_mg": 2, "potassio_mg": 2, "vitamina_c_mg": 2, "vitamina_d_mcg": 5,
              "vitamina_b12_mcg": 6}


def level(weeks, threshold):
    if weeks >= threshold + 2:
        return "encaminhar"
    if weeks >= threshold:
        return "red_flag"
    return "reforco" if weeks >= 2 else "sugestao"


def replay(events: pd.DataFrame, order: list[str]):
    """Apply alert calls one by one, as the raise and resolve calls do."""
    episodes, trace = {}, {}
    for r in events.sort_values(order).itertuples():
        eps = episodes.setdefault((r.subject_id, r.nutrient), [])
        current = eps[-1] if eps and eps[-1]["active"] else None
        if r.action == "raise":
            if current is None:
                current = {"first": r.event_date, "weeks": 0, "active": True, "resolved": None}
                eps.append(current)
            current["weeks"] += 1
            current["suggestion"], current["reviewed"] = r.suggestion, r.event_date
            trace[r.event_id] = current["weeks"]
        elif r.action == "resolve" and current is not None:
            current["active"], current["resolved"] = False, r.event_date
    rows = set()
    for (subject, nutrient), eps in episodes.items():
        for i, e in enumerate(eps, 1):
            t = THRESHOLDS.get(nutrient, 3)
            rows.add((subject, nutrient, i, e["first"], e["weeks"], t, level(e["weeks"], t),
                      e["suggestion"], e["reviewed"], e["resolved"], e["active"]))
    return rows, trace


def episode_rows(df):
    return {tuple(r) for r in df.select(
        "subject_id", "nutrient", "episode", "first_flagged_at", "weeks_below", "escalation_threshold",
        "escalation_level", "last_suggestion", "last_reviewed_at", "resolved_at", "is_active").collect()}


def events_of(tables_dir):
    return pq.read_table(f"{tables_dir}/alert_events.parquet").to_pandas().drop_duplicates("event_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alert_replay_trace_and_merge(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    events = events_of(tables_dir)
    want, trace = replay(events, ["seq", "event_id"])
    assert episode_rows(alert_jobs.replay_alerts(spark, tables_dir)) == want
    got_trace = {r.event_id: r.weeks_below for r in alert_jobs.alert_trace(spark, tables_dir).collect()}
    assert got_trace == trace
    events["phase"] = (events["received_at"] >= pd.Timestamp("2026-04-01", tz="UTC")).astype(int)
    merged, _ = replay(events, ["phase", "seq", "event_id"])
    assert episode_rows(alert_jobs.apply_alert_events(spark, tables_dir)) == merged


def test_alert_replay_random_logs(spark):
    rng = random.Random(7)
    rows = []
    for event_id in range(1, 400):
        rows.append((event_id, rng.randint(1, 3), rng.randint(1, 60), dt.date(2026, 1, 1)
                     + dt.timedelta(days=rng.randint(0, 90)), rng.choice(["zinco_mg", "Sodio_mg"]),
                     rng.choice(["raise", "raise", "resolve"]), rng.choice([None, "s"])))
    pdf = pd.DataFrame(rows, columns=["event_id", "subject_id", "seq", "event_date", "nutrient",
                                      "action", "suggestion"])
    df = spark.createDataFrame(pdf).withColumn("received_at", F.current_timestamp())
    from platewise.operators.alerts import replay_alerts
    want, _ = replay(pdf, ["seq", "event_id"])
    assert episode_rows(replay_alerts(df)) == want


def test_bucketed_windows_equal_plain_windows(spark):
    rng = random.Random(3)
    # One hot key with most rows, as a shared account would have.
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 5), rng.randint(0, 40), i, rng.randint(0, 1))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, day int, t int, v int")
    order = [F.col("t")]
    got = running_total(df, ["k"], "day", order, F.col("v"), "rt", include_current=False)
    got = row_number_within(got, ["k"], "day", order, out="rn")
    w = Window.partitionBy("k").orderBy("day", "t")
    want = df.withColumn("rt", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                          F.lit(0))).withColumn("rn", F.row_number().over(w))
    cols = ["k", "day", "t", "rt", "rn"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    desc = row_number_within(df, ["k"], "day", [F.col("t").desc()], out="rn", bucket_descending=True)
    w2 = Window.partitionBy("k").orderBy(F.col("day").desc(), F.col("t").desc())
    want2 = df.withColumn("rn", F.row_number().over(w2))
    assert sorted(map(tuple, desc.select("t", "rn").collect())) == sorted(map(tuple, want2.select("t", "rn").collect()))


def test_substitution_groups_equal_union_find(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    sets = pq.read_table(f"{tables_dir}/workout_sets.parquet").to_pandas()
    catalog = pq.read_table(f"{tables_dir}/exercises.parquet").to_pandas()
    names = dict(zip(catalog.exercise_id, catalog.name))
    def key(s):
        return None if s is None or pd.isna(s) else (s.strip().lower() or None)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in sets.itertuples():
        a, alt = key(r.exercise_name), key(r.alternative_for)
        cat = key(names.get(r.exercise_id)) if not pd.isna(r.exercise_id) else None
        for node in (a, alt, cat):
            if node:
                find(node)
        if a and cat:
            union(a, cat)
        if a and alt and r.is_alternative:
            union(a, alt)
    want = {n: find(n) for n in parent}
    got = {r.name: r.group_key for r in insights.exercise_substitution_groups(spark, tables_dir).collect()}
    assert got == want


def test_calorie_imputation_equals_lstsq(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    m = pq.read_table(f"{tables_dir}/meals.parquet").to_pandas().drop_duplicates("meal_id")
    cols = ["protein_g", "carbs_g", "fat_g"]
    for c in cols + ["calories"]:
        m[c] = m[c].astype(float)
    train = m.dropna(subset=cols + ["calories"])
    train = train[(train.calories > 0) & (train.calories <= 5000)]
    coef = np.linalg.lstsq(train[cols].to_numpy(), train.calories.to_numpy(), rcond=None)[0]
    rows = insights.calorie_imputation(spark, tables_dir).collect()
    todo = m[m.calories.isna()].dropna(subset=cols)
    assert len(rows) == len(todo)
    assert np.allclose([rows[0].a, rows[0].b, rows[0].c], coef, rtol=1e-9)


def test_approximations_within_bounds(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    m = pq.read_table(f"{tables_dir}/meals.parquet").to_pandas().drop_duplicates("meal_id")
    month = m.logged_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    exact = m.groupby(month).subject_id.nunique()
    for r in insights.approx_active_subjects(spark, tables_dir).collect():
        assert abs(r.active_subjects - exact[r.month_start]) <= 0.02 * exact[r.month_start]
    keys = m.description.str.lower().str.split().str.join(" ")
    counts = keys.value_counts()
    n = len(m)
    top = insights.approx_top_foods(spark, tables_dir).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    for r in top:
        assert abs(r.meals - counts[r.description]) <= 0.001 * n
    reported = {r.description for r in top}
    twentieth = counts.iloc[19]
    assert all(k in reported for k, c in counts.items() if c > twentieth + 0.002 * n)


def test_calorie_quantiles_rank_error(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    from platewise.operators import nutrition
    from platewise.sources.tables import Tables
    t = Tables(spark, tables_dir)
    totals = nutrition.daily_macros(t.meals, t.subjects, "2025-01-01", "2026-12-31") \
        .filter("meals > 0").select("day", "calories").toPandas()
    by_day = {d: sorted(float(x) for x in g.calories) for d, g in totals.groupby("day")}
    for r in insights.approx_calorie_quantiles(spark, tables_dir).collect():
        values = by_day[r.day]
        n = len(values)
        assert r.subject_days == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = max(int(np.ceil(q * n)), 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == float(v)]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def expected_time(text, received_at, zone):
    """Plain reading of a meal time text (None = no time, False = unreadable)."""
    import re
    t = None if text is None else text.strip()
    if not t:
        return None
    if "T" in t or "-" in t:
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?(Z|[+-]\d{2}:\d{2})?", t)
        if not m:
            return False
        try:
            local = dt.datetime.fromisoformat(f"{m[1]}T{m[2]}:{m[3]}:{m[4] or '00'}")
        except ValueError:
            return False
        if m[5]:
            tz = dt.timezone.utc if m[5] == "Z" else dt.datetime.strptime(m[5], "%z").tzinfo
            return local.replace(tzinfo=tz).astimezone(dt.timezone.utc)
        return local.replace(tzinfo=ZoneInfo(zone)).astimezone(dt.timezone.utc)
    m = re.fullmatch(r"(\d{1,2}):(\d{2})", t)
    if not m or int(m[1]) > 23 or int(m[2]) > 59:
        return False
    day = received_at.astimezone(ZoneInfo(zone)).date()
    local = dt.datetime(day.year, day.month, day.day, int(m[1]), int(m[2]))
    return local.replace(tzinfo=ZoneInfo(zone)).astimezone(dt.timezone.utc)


def fits(value, type_text):
    """Whether a number, rounded half up to the type's scale, fits ``decimal(p,s)``."""
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
    if value is None:
        return True
    precision, scale = (int(x) for x in type_text[len("decimal("):-1].split(","))
    try:
        rounded = Decimal(repr(value)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return abs(rounded) < Decimal(10) ** (precision - scale)


def utc_naive(value):
    if value is None:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_meal_ingest_equals_plain_rules(spark, data_root, scale):
    from platewise.operators.ingest import NUMBER_TYPES
    tables_dir = f"{data_root}/{scale}"
    changes = pq.read_table(f"{tables_dir}/meal_changes.parquet").to_pylist()
    subjects = {r["subject_id"]: r["time_zone"] for r in pq.read_table(f"{tables_dir}/subjects.parquet").to_pylist()}
    stored = set(pq.read_table(f"{tables_dir}/meals.parquet").column("meal_id").to_pylist())
    seen, want = set(), {}
    for c in changes:
        if c["op"] != "add" or c["change_id"] in seen or c["meal_id"] in stored:
            continue
        seen.add(c["change_id"])
        zone = subjects.get(c["subject_id"]) or "Europe/Lisbon"
        when = expected_time(c["time_text"], c["received_at"], zone)
        ok = when is not False and c["description"] is not None
        ok = ok and all(len(c[k] or "") <= n for k, n in
                        (("meal_type", 50), ("cooking_state", 20), ("portion_basis", 20)))
        ok = ok and all(fits(c[k], t) for k, t in NUMBER_TYPES.items())
        if ok:
            want[c["meal_id"]] = utc_naive(when)
    got = {r.meal_id: utc_naive(r.meal_time) for r in maintenance.ingest_meals(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patches_equal_plain_rules(spark, data_root, scale):
    from decimal import ROUND_HALF_UP, Decimal

    from platewise.operators.ingest import EDITABLE, NUMBER_TYPES
    tables_dir = f"{data_root}/{scale}"
    meals = {r["meal_id"]: r for r in pq.read_table(f"{tables_dir}/meals.parquet").to_pylist()}
    zones = {r["subject_id"]: r["time_zone"] for r in pq.read_table(f"{tables_dir}/subjects.parquet").to_pylist()}
    patches = {c["change_id"]: c for c in pq.read_table(f"{tables_dir}/meal_changes.parquet").to_pylist()
               if c["op"] == "patch"}
    outcomes = {}
    for c in sorted(patches.values(), key=lambda c: (c["seq"], c["change_id"])):
        sent = c["time_text"] is not None and c["time_text"].strip() != ""
        fields = sum(c[f] is not None for f in EDITABLE) + int(sent)
        target = meals.get(c["meal_id"])
        if fields == 0:
            outcomes[c["change_id"]] = "empty"
            continue
        if target is None:
            outcomes[c["change_id"]] = "not_found"
            continue
        zone = zones.get(target["subject_id"]) or "Europe/Lisbon"
        when = expected_time(c["time_text"], c["received_at"], zone) if sent else None
        if when is False or not all(fits(c[k], t) for k, t in NUMBER_TYPES.items()):
            outcomes[c["change_id"]] = "rejected"
            continue
        outcomes[c["change_id"]] = "updated"
        for f in EDITABLE:
            if c[f] is not None:
                v = c[f]
                if f in NUMBER_TYPES:
                    v = Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                target[f] = v
        if sent:
            target["meal_time"] = when
    got_outcomes = {r.change_id: r.outcome for r in maintenance.patch_outcomes(spark, tables_dir).collect()}
    assert got_outcomes == outcomes
    got = {r.meal_id: r for r in maintenance.patch_meals(spark, tables_dir).collect()}
    assert set(got) == set(meals)
    for meal_id, want in meals.items():
        row = got[meal_id]
        assert utc_naive(row.meal_time) == utc_naive(want["meal_time"])
        for f in EDITABLE:
            a, b = getattr(row, f), want[f]
            assert (float(a) if isinstance(a, Decimal) else a) == (float(b) if isinstance(b, Decimal) else b)
