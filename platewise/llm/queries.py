"""The corpus operators applied to the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (
    alignment,
    chat,
    embeddings,
    exact_dedup,
    fill_in_middle,
    language,
    near_duplicates,
    packing,
    pages,
    pieces,
    repeated_spans,
    token_lengths,
    toxicity,
)
from platewise.llm.storage import stored
from platewise.session import new_output_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones contain."""
    return repeated_spans.without_repeated_spans(documents(spark, folder))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted text."""
    formatted = chat.format_conversations(conversations)
    back = formatted.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat.read_learned_text(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"), "escaped_turns")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "escaped_turns")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of 2,048 tokens."""
    return packing.pack(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.learn_toxicity(documents(spark, folder), labels.filter(~held_out))
    return documents(spark, folder).select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit would keep of the documents' tokens."""
    return token_lengths.context_limits(token_lengths.length_histogram(documents(spark, folder)))


def close_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings with equal labels."""
    return embeddings.close_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    held_out = fold(F.col("doc_id"), 4) == 2
    known = language.learn_languages(documents(spark, folder).filter(~held_out))
    return documents(spark, folder).select(
        "doc_id", held_out.alias("held_out"), language.language(F.col("text"), known).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word runs."""
    return near_duplicates.similar_documents(documents(spark, folder)).drop("text_code")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, by an index of digests that starts empty."""
    index = exact_dedup.DigestIndex(spark, new_output_path(spark, "digest_index"))
    return index.add(documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests."""
    ids = documents(spark, folder).select("doc_id", pieces.encode_and_decode(F.col("text")).alias("found"))
    return ids.select("doc_id", "found.ids", "found.decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    docs = documents(spark, folder)
    groups = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = stored(alignment.aligned_texts(docs).withColumn("groups_sha256", groups).drop("groups"),
                     "aligned_texts")
    return alignment.aligned_documents(docs, aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def texts_with_moved_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut between lines and rearranged for filling in its middle, as digests."""
    moved = fill_in_middle.fill_in_middle(documents(spark, folder))
    return moved.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_texts(spark.read.parquet(f"{folder}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
