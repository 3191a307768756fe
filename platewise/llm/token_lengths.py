"""Exact histogram of encoded document lengths and what follows from it."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import stored
from platewise.llm.tokens import token_ids, vocabulary_path


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``length, documents``: how many texts encode to each number of tokens.

    Null and empty texts have length 0; repeated rows count each time.
    """
    path = vocabulary or vocabulary_path()

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_ids(path)
        for batch in batches:
            counts = batch["text"].map(encoder.count).value_counts()
            yield pd.DataFrame({"length": counts.index, "documents": counts.to_numpy()})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInPandas(lengths, "length long, documents long")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit that some document just fills would keep of the corpus.

    For every length L: ``documents`` and ``tokens`` of exactly that length,
    ``longer_documents`` that L would truncate, ``kept_tokens`` when every text is cut
    to L, ``fitting_tokens`` of the texts that fit whole, and ``quantile``, the share of
    documents of at most L tokens.  Limits between two lengths follow from the lower
    row: each further token of context keeps ``longer_documents`` more.

    The windows run over distinct lengths, not documents; lengths are first summed in
    blocks, so no task orders more than one block of them.  The histogram is written
    once, so texts are encoded once although it is read twice.
    """
    block = 256
    table = stored(histogram, "length_histogram").withColumn("tokens", F.col("length") * F.col("documents")).withColumn(
        "block", F.floor(F.col("length") / block))
    blocks = table.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    in_order = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    before = blocks.select(
        "block", F.coalesce(F.sum("d").over(in_order), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("t").over(in_order), F.lit(0)).alias("tokens_before"),
        F.sum("d").over(everything).alias("all_documents"))
    upto = Window.partitionBy("block").orderBy("length")
    fitting = F.col("documents_before") + F.sum("documents").over(upto)
    return table.join(before, "block").select(
        "length", "documents", "tokens",
        (F.col("all_documents") - fitting).alias("longer_documents"),
        (F.col("tokens_before") + F.sum("tokens").over(upto)).alias("fitting_tokens"),
        (fitting / F.col("all_documents")).alias("quantile"),
    ).withColumn("kept_tokens", F.col("fitting_tokens") + F.col("length") * F.col("longer_documents"))
