"""Identity of document rows and written intermediate tables."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from typing import TypeVar

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import new_output_path


#: Spark's setting for how much data goes to a Python worker at once.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Texts worked on before their results leave the Python worker.
ROWS_PER_STEP = 100

Rows = TypeVar("Rows", pd.DataFrame, pd.Series)


def hand_over_in_small_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let this session pass texts to Python a few megabytes at a time, not 10,000 rows.

    Python workers stay alive between stages and keep the memory of their largest batch.
    A size that the application was started with stays as it is.
    """
    if not spark.sparkContext.getConf().contains(BATCH_SETTING):
        spark.conf.set(BATCH_SETTING, size)


def return_free_memory() -> None:
    """Give the memory that this process has freed back to the system.

    Python workers live on after a task.  What they hoard is missing to the executor
    while later stages run, also those without Python.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it, and needs it
    if trim:
        trim(0)


def in_small_steps(batches: Iterator[Rows]) -> Iterator[Rows]:
    """All rows of ``batches``, a few at a time; after each batch, free memory is returned."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_STEP):
            yield batch[start:start + ROWS_PER_STEP].copy()
        del batch
        return_free_memory()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_code(doc_id: Column, text: Column) -> Column:
    """A digest that tells documents with equal or no ids apart; null texts count as empty.

    It has 128 bits for documents without an id, which it alone names, and 64 for others.
    """
    digest = F.unhex(F.md5(F.coalesce(text, F.lit(""))))
    return F.when(doc_id.isNull(), digest).otherwise(F.substring(digest, 1, 8))


def sortable(number: Column) -> Column:
    """A long as nine bytes that sort like it; null is a single byte and sorts last."""
    flipped = F.hex(number.cast("long").bitwiseXOR(F.lit(-2**63)))
    return F.unhex(F.when(number.isNull(), "01").otherwise(F.concat(F.lit("00"), F.lpad(flipped, 16, "0"))))


def from_sortable(name: Column) -> Column:
    """The long at the beginning of a name made with :func:`sortable`."""
    code = F.hex(F.substring(name, 1, 9))
    number = F.conv(F.substring(code, 3, 16), 16, -10).cast("long").bitwiseXOR(F.lit(-2**63))
    return F.when(code.startswith("00"), number)


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text_code, text`` with null texts as empty ones.

    ``doc_id`` and ``text_code`` together name a row: documents without an id or with
    the id of another one stay apart, while rows repeated exactly are one document.
    """
    return docs.select("doc_id", text_code(F.col("doc_id"), F.col("text")).alias("text_code"),
                       F.coalesce("text", F.lit("")).alias("text"))


def same_document(docs: DataFrame, decisions: DataFrame) -> Column:
    """Join condition between rows of ``docs`` and a table with ``doc_id, text_code``."""
    return (docs["doc_id"].eqNullSafe(decisions["doc_id"])
            & (text_code(docs["doc_id"], docs["text"]) == decisions["text_code"]))


def without_dropped(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs``, all columns, that ``dropped(doc_id, text_code)`` does not name."""
    return docs.join(dropped, same_document(docs, dropped), "left_anti")


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each document that is stored in several equal rows.

    Only the few documents concerned are shuffled with their texts.
    """
    repeated = keyed(docs).groupBy("doc_id", "text_code").count().filter("count > 1").drop("count")
    repeated = stored(repeated, "repeated_rows")
    again = docs.join(repeated, same_document(docs, repeated), "left_semi")
    return without_dropped(docs, repeated).unionByName(again.dropDuplicates(["doc_id", "text"]))
