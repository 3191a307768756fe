"""Runnable alert jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import alerts as ops
from platewise.operators import nutrition as nutrition_ops
from platewise.plans.common import write_snapshot
from platewise.sources.tables import Tables


def replay_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.replay_alerts(Tables(spark, tables_dir).alert_events)


def alert_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.alert_trace(Tables(spark, tables_dir).alert_events)


def active_alerts(spark: SparkSession, tables_dir: str, as_of="2026-06-30") -> DataFrame:
    return ops.active_alerts(ops.episodes_as_of(Tables(spark, tables_dir).alert_events, as_of))


def resolved_alerts(spark: SparkSession, tables_dir: str, as_of="2026-06-30") -> DataFrame:
    return ops.resolved_alerts(
        ops.episodes_as_of(Tables(spark, tables_dir).alert_events, as_of), as_of)


def export_alert_report(spark: SparkSession, tables_dir: str, as_of="2026-06-30") -> DataFrame:
    """Write one JSON alert report per subject and return the written reports."""
    report = ops.alert_report(Tables(spark, tables_dir).alert_events, as_of)
    return write_snapshot(spark, report, "alert_reports")


def alert_cycle(spark: SparkSession, tables_dir: str, start_week="2025-10-06",
                end_week="2026-06-22") -> DataFrame:
    """Run the weekly breach rule for everyone and store the episodes as the alert snapshot."""
    t = Tables(spark, tables_dir)
    breaches = nutrition_ops.weekly_breaches(t.meals, t.subjects, start_week, end_week)
    return write_snapshot(spark, ops.alert_cycle(breaches), "alert_snapshot")


def store_alert_snapshot(spark: SparkSession, episodes: DataFrame, applied: DataFrame,
                         name: str = "alert_snapshot") -> tuple[DataFrame, DataFrame]:
    """Write episodes and the ``event_id`` of every call they include; return both, read back."""
    return (write_snapshot(spark, episodes, name),
            write_snapshot(spark, applied.select("event_id").distinct(), f"{name}_applied"))


def merge_alert_calls(spark: SparkSession, snapshot: DataFrame, applied: DataFrame,
                      calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the calls that a stored snapshot does not include yet into it.

    Calls are recognised by ``event_id``, so merging the same calls again changes
    nothing, and calls of one instant may arrive in different batches.
    """
    new = calls.join(applied, "event_id", "left_anti")
    if new.isEmpty():
        return snapshot, applied
    return store_alert_snapshot(spark, ops.apply_alert_batch(snapshot, new),
                                applied.unionByName(new.select("event_id")))


def apply_alert_events(spark: SparkSession, tables_dir: str,
                       cutoff="2026-04-01 00:00:00") -> DataFrame:
    """Store the snapshot of calls received before ``cutoff`` (UTC), then merge the later calls into it."""
    events = Tables(spark, tables_dir).alert_events
    cut = F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    before = events.filter(F.col("received_at") < cut)
    stored, applied = store_alert_snapshot(spark, ops.replay_alerts(before), before)
    merged, _ = merge_alert_calls(spark, stored, applied, events.filter(F.col("received_at") >= cut))
    return merged


def alert_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each subject's resolved alerts reopen within four weeks."""
    return ops.alert_recurrence(ops.replay_alerts(Tables(spark, tables_dir).alert_events))
