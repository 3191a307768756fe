"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def frame(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``schema`` from dicts; absent fields are NULL, numbers become decimals."""
    out = []
    for row in rows:
        values = []
        for field in schema.fields:
            v = row.get(field.name)
            if isinstance(field.dataType, T.DecimalType) and v is not None:
                v = decimal.Decimal(str(v))
            values.append(v)
        out.append(tuple(values))
    return spark.createDataFrame(out, schema)


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    result = con.sql(sql)
    return result.fetchall(), [d[0] for d in result.description]


def norm(value):
    """Comparable form: floats and decimals to 6 places, UTC-naive times, tuples for lists."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    return value


def as_multiset(rows, columns=None) -> list:
    if columns is None:
        data = [tuple(norm(v) for v in r) for r in rows]
    else:
        data = [tuple(norm(r[c]) for c in columns) for r in rows]
    return sorted(data, key=repr)
