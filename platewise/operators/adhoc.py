"""Ad-hoc access: SQL over the stored tables, bulk corrections and schema evolution.

Ad-hoc SQL is Spark's own dialect over temporary views of the tables.
Corrections never update files in place: each returns the corrected table as
a DataFrame, to be written as a new snapshot.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.sources.schemas import TABLE_SCHEMAS
from platewise.sources.tables import load_table


def register_tables(spark: SparkSession, tables_dir: str, names=None) -> list[str]:
    """Create a temporary view per stored table, named after it."""
    names = list(names or TABLE_SCHEMAS)
    for name in names:
        load_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names


def adhoc_query(spark: SparkSession, tables_dir: str, sql: str,
                args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a read query over the tables (named parameters as ``:name``)."""
    register_tables(spark, tables_dir)
    return spark.sql(sql, args=dict(args) if args else None)


def _holds(where: Column) -> Column:
    """A predicate where NULL counts as false, as in a SQL WHERE clause."""
    return F.coalesce(where, F.lit(False))


def bulk_update(df: DataFrame, where: Column, values: Mapping[str, Column]) -> DataFrame:
    """Set ``values`` on the rows where ``where`` holds; other rows and columns unchanged."""
    hit = _holds(where)
    cols = []
    for field in df.schema.fields:
        if field.name in values:
            cols.append(F.when(hit, values[field.name].cast(field.dataType))
                        .otherwise(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def bulk_delete(df: DataFrame, where: Column) -> DataFrame:
    """Drop the rows where ``where`` holds (rows where it is NULL stay)."""
    return df.filter(~_holds(where))


def bulk_insert(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows``; absent columns are NULL, types follow the table."""
    return df.unionByName(evolve_schema(rows, df.schema), allowMissingColumns=False)


def affected_rows(df: DataFrame, where: Column) -> int:
    """How many rows a correction with this predicate touches."""
    return df.agg(F.count_if(_holds(where)).alias("n")).first()["n"]


def evolve_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Bring ``df`` to ``target``: add missing columns as NULL, cast, order as declared.

    Running it again on its own output changes nothing.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields])


def column_fill(name: str, df: DataFrame, added: Collection[str] = ()) -> DataFrame:
    """Per column of the table ``name``: all rows, those with a value, and whether it is ``added``."""
    counts = df.agg(F.count(F.lit(1)).alias("all"), *[F.count(c).alias(f"n_{c}") for c in df.columns])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("all").alias("row_count"), F.col(f"n_{c}").alias("filled_count"),
                 F.lit(c in added).alias("added")) for c in df.columns])))
