"""State of a stream read from a snapshot and the epochs after it."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.session import new_output_path
from platewise.streaming import store

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.LongType())])


def state(spark, base):
    return {r["key"]: r["value"] for r in store.latest_per_key(store.read_state(spark, base, SCHEMA), ["key"]).collect()}


def test_a_read_covers_one_snapshot_and_what_came_after_it(spark):
    base, want = new_output_path(spark, "test_store"), {}
    assert state(spark, base) == {}
    for epoch in [0, 1, 2, 3, 4, 4, 5, 5, 6]:  # two batches are replayed after a failure
        rows = [(k, 10 * epoch + k) for k in (epoch, epoch + 1, 99)]
        store.write_epoch(spark.createDataFrame(rows, SCHEMA), base, epoch)
        store.keep_snapshot(spark, base, SCHEMA, ["key"], epoch, every=3)
        want.update(rows)
        assert state(spark, base) == want
    read = store.read_state(spark, base, SCHEMA)
    assert {r[0] for r in read.select("epoch").distinct().collect()} == {5, 6}
    assert not any("epoch=1/" in f or "epoch=3/" in f for f in read.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
