"""Ad-hoc SQL, bulk corrections and schema evolution (rows built here are made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from platewise.operators import adhoc
from platewise.sources import schemas as S
from tests.helpers import frame, utc


def test_adhoc_query_reads_every_table(spark, data_root):
    df = adhoc.adhoc_query(spark, f"{data_root}/sf0.01",
                           "SELECT count(*) AS n FROM meals WHERE subject_id = :s", {"s": 4242})
    meals = spark.read.parquet(f"{data_root}/sf0.01/meals.parquet").select("subject_id").toPandas()
    assert df.first().n == (meals["subject_id"] == 4242).sum() > 0
    names = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert set(S.TABLE_SCHEMAS) <= names


def test_corrections_are_null_safe(spark):
    rows = [{"meal_id": i, "subject_id": 1, "logged_at": utc("2026-06-01T08:00:00"), "description": "d",
             "calories": kcal} for i, kcal in [(1, 100), (2, 9000), (3, None)]]
    meals = frame(spark, S.MEALS, rows)
    absurd = F.col("calories") > 5000
    assert adhoc.affected_rows(meals, absurd) == 1
    fixed = adhoc.bulk_update(meals, absurd, {"calories": F.lit(None)})
    assert {r.meal_id: r.calories for r in fixed.collect()}[2] is None
    assert fixed.schema == meals.schema
    kept = adhoc.bulk_delete(meals, absurd)
    assert sorted(r.meal_id for r in kept.collect()) == [1, 3]
    grown = adhoc.bulk_insert(meals, spark.createDataFrame([(4, 1)], "meal_id long, subject_id long"))
    assert grown.count() == 4 and grown.schema == meals.schema


def test_evolve_schema_is_repeatable(spark):
    old = spark.createDataFrame([(1, 2, 80.5)], "measurement_id long, subject_id long, weight_kg double")
    once = adhoc.evolve_schema(old, S.BODY_METRICS)
    assert once.columns == S.BODY_METRICS.fieldNames()
    twice = adhoc.evolve_schema(once, S.BODY_METRICS)
    assert twice.collect() == once.collect() and twice.schema == once.schema
