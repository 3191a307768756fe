"""Typed reading of the stored tables.

Tables live as Parquet, one folder (or file) per table under a tables folder:
``<tables_dir>/<name>.parquet``.  Every read uses the declared schema, so
column pruning and filter pushdown reach the scan and no job infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from platewise.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _strip(dtype: T.DataType) -> T.DataType:
    """Drop nullability so that only names and types are compared."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip(dtype.keyType), _strip(dtype.valueType), True)
    return dtype


def check_schema(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless the stored footer schema equals the declared one."""
    stored = _strip(spark.read.parquet(table_path(tables_dir, name)).schema)
    declared = _strip(TABLE_SCHEMAS[name])
    if stored != declared:
        stored_fields = {f.name: f.dataType for f in stored.fields}
        problems = []
        for field in declared.fields:
            found = stored_fields.get(field.name)
            if found is None:
                problems.append(f"missing {field.name}")
            elif found != field.dataType:
                problems.append(f"{field.name}: {found.simpleString()} != {field.dataType.simpleString()}")
        extra = set(stored_fields) - {f.name for f in declared.fields}
        problems += [f"unexpected {c}" for c in sorted(extra)]
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems or ["column order differs"]))


def load_table(spark: SparkSession, tables_dir: str, name: str, check: bool = False) -> DataFrame:
    """Read one stored table with its declared schema."""
    if check:
        check_schema(spark, tables_dir, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).meals`` reads ``meals`` with its schema."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return load_table(self.spark, self.tables_dir, name)
