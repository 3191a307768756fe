"""Tables that arrive as comma-separated or JSON files, with damaged entries set apart.

Files may be compressed, as their names' endings tell (``.gz``); one task reads each of those.

Store the rows with all columns before using them: Spark does not look for damage in
columns that a query leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column with the text of an entry that does not fit the schema; null for good ones.
DAMAGED = "damaged_entry"
#: Stands for a quoted empty text while a file is read, as Spark reads unquoted ones as null.
EMPTY = "\ufffe"


def _with_damaged(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(DAMAGED, T.StringType())])


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of comma-separated files with a header, and ``damaged_entry``.

    Quotes inside quoted texts are doubled.  An empty field is null, ``""`` an empty text.
    As texts may hold line breaks, each file is read by one task: a large table should
    come in many files.
    """
    rows = (spark.read.schema(_with_damaged(schema)).option("columnNameOfCorruptRecord", DAMAGED)
            .option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("escape", '"').option("emptyValue", EMPTY).csv(path))
    return rows.select(*[
        F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else f.name for f in schema.fields], DAMAGED)


def read_json_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of files with one JSON object in each line, and ``damaged_entry``."""
    return spark.read.schema(_with_damaged(schema)).option("columnNameOfCorruptRecord", DAMAGED).json(path)
