"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before kept.  Its result is written to shared storage and
read back, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import exact_dedup, near_duplicates, packing, repeated_spans, toxicity
from platewise.llm.storage import (
    hand_over_in_small_batches,
    stored,
    without_dropped,
    without_repeated_rows,
)
from platewise.session import new_output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted to the stored labels does not find toxic."""
    hand_over_in_small_batches(spark)
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(model.score(docs["text"]) < toxicity.THRESHOLD)


def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text; letter case of A to Z does not matter."""
    index = exact_dedup.DigestIndex(spark, new_output_path(spark, "digest_index"))
    dropped = index.add(docs).filter("NOT kept").select("doc_id", "text_code")
    return without_repeated_rows(without_dropped(docs, stored(dropped, "dropped")))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    hand_over_in_small_batches(spark)
    dropped = near_duplicates.similar_documents(docs).filter("NOT kept").select("doc_id", "text_code")
    return without_dropped(docs, stored(dropped, "dropped"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of earlier ones; those that are empty then, or were, go."""
    hand_over_in_small_batches(spark)
    cut = repeated_spans.without_repeated_spans(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.filter("text IS NOT NULL AND text != ''")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences."""
    hand_over_in_small_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_equal),
    ("near duplicates", drop_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
