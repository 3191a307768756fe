"""Shared pieces of the runnable jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from platewise.session import new_output_path


def write_snapshot(spark: SparkSession, df: DataFrame, name: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot of ``name`` in the storage root and read it back.

    Reading back cuts the lineage: later steps and callers scan the written files.
    """
    path = new_output_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(spark: SparkSession, rows: DataFrame, key: str, path: str, name: str) -> DataFrame:
    """Append to the table at ``path`` the rows whose ``key`` it does not hold; return them.

    They are written as a snapshot of ``name`` first, so the table is not read while it grows.
    """
    held = stored_rows(spark, path, rows.schema).select(key).distinct()
    added = write_snapshot(
        spark, rows.join(held, rows[key].eqNullSafe(held[key]), "left_anti"), name)
    added.write.mode("append").parquet(path)
    return added
