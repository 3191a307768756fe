"""Batches appended to a stored table: a rerun adds nothing."""

from __future__ import annotations

import pytest

from platewise.plans import maintenance


@pytest.mark.parametrize("job, table", [
    (maintenance.ingest_body_metrics, ""),
    (maintenance.ingest_workouts, "/workouts"),
    (maintenance.seed_default_plans, ""),
])
def test_second_run_adds_nothing(spark, data_root, tmp_path, job, table):
    path = str(tmp_path / "stored")
    added = job(spark, f"{data_root}/odd", path).count()
    assert added > 0
    assert job(spark, f"{data_root}/odd", path).count() == 0
    assert spark.read.parquet(path + table).count() == added


def test_two_batches_of_workouts_share_tables_and_names(spark, data_root, tmp_path):
    path = str(tmp_path / "stored")
    for batch in ("sf0.001", "sf0.01", "sf0.001"):
        maintenance.ingest_workouts(spark, f"{data_root}/{batch}", path)
    names = spark.read.parquet(f"{path}/exercises")
    assert names.count() == names.select("exercise_id").distinct().count()
    stored = {row[0] for row in spark.read.parquet(f"{path}/workouts").select("workout_id").collect()}
    for batch in ("sf0.001", "sf0.01"):
        logs = spark.read.parquet(f"{data_root}/{batch}/workout_logs.parquet")
        assert {row[0] for row in logs.select("log_id").collect()} <= stored
