"""The alert stream with late and repeated calls, small blocks and a restart.  All calls are made up."""

from __future__ import annotations

import datetime as dt
import random

from platewise.operators.alerts import replay_alerts
from platewise.sources.schemas import ALERT_EVENTS
from platewise.streaming import alerts, store


def call(seq: int, key: tuple[int, str], action: str) -> tuple:
    day = dt.date(2026, 1, 1) + dt.timedelta(days=seq)
    known = {"event_id": 1000 * key[0] + seq, "subject_id": key[0], "nutrient": key[1], "seq": seq,
             "event_date": day, "action": action, "suggestion": f"try {seq}" if seq % 3 else None}
    return tuple(known.get(name) for name in ALERT_EVENTS.fieldNames())


def test_late_and_repeated_calls_count_once_and_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "BLOCK", 4)
    monkeypatch.setattr(store, "SNAPSHOT_EVERY", 2)
    choose = random.Random(5)
    calls = [call(seq, key, choose.choice(["raise", "raise", "resolve"]))
             for key in ((1, "ferro_mg"), (2, "zinco_mg")) for seq in range(1, 25)]
    choose.shuffle(calls)
    arrivals = [calls[:20], calls[15:40], calls[40:] + calls[:3]]
    feed, folders = str(tmp_path / "feed"), (str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    for arrived in arrivals:
        spark.createDataFrame(arrived, ALERT_EVENTS).coalesce(1).write.mode("append").parquet(feed)
        query = alerts.start(spark.readStream.schema(ALERT_EVENTS).parquet(feed), *folders)
        query.awaitTermination()
    want = replay_alerts(spark.createDataFrame(calls, ALERT_EVENTS))
    assert want.count() > 4
    got = alerts.current_episodes(spark, folders[0])
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())
