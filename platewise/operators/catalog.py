"""One catalog entry for each exercise, whatever way its name was typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_name(name: Column) -> Column:
    """A name without outer white space, repeated white space and upper case; accents stay."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def merged_entries(exercises: DataFrame) -> DataFrame:
    """``exercise_id, merged_into, name`` for every catalog entry.

    Entries with the same name merge into the one with the lowest id.  An entry without
    a name stays on its own.
    """
    name = F.coalesce(same_name(F.col("name")), F.concat(F.lit("\n"), F.col("exercise_id").cast("string")))
    named = exercises.select("exercise_id", "name", name.alias("same"))
    first = named.groupBy("same").agg(F.min("exercise_id").alias("merged_into"))
    return named.join(first, "same").groupBy("exercise_id").agg(
        F.min("merged_into").alias("merged_into"), F.min("name").alias("name"))


def merged_catalog(exercises: DataFrame, merged: DataFrame) -> DataFrame:
    """The remaining entries; their nulls are filled from merged ones, the lowest id first."""
    rows = exercises.join(merged.select("exercise_id", "merged_into"), "exercise_id")
    filled = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("exercise_id"))).alias(c)
              for c in exercises.columns if c not in ("exercise_id", "is_active")]
    return rows.groupBy("merged_into").agg(*filled, F.bool_or("is_active").alias("is_active")).withColumnRenamed(
        "merged_into", "exercise_id").select(*exercises.columns)


def relinked_sets(workout_sets: DataFrame, merged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every set once, linked to the entry that remains, with ``stored_exercise_id`` and ``catalog_name``.

    A set whose id is missing or unknown is linked by its exercise name; if no entry has
    that name, it keeps its id.
    """
    by_id = merged.select(F.col("exercise_id").alias("stored_exercise_id"), "merged_into")
    by_name = catalog.filter("name IS NOT NULL").groupBy(same_name(F.col("name")).alias("same")).agg(
        F.min("exercise_id").alias("named"))
    names = catalog.select("exercise_id", F.col("name").alias("catalog_name"))
    sets = workout_sets.dropDuplicates(["set_id"]).withColumnRenamed("exercise_id", "stored_exercise_id")
    return (sets.join(by_id, "stored_exercise_id", "left")
            .withColumn("same", F.when(F.col("merged_into").isNull(), same_name(F.col("exercise_name"))))
            .join(by_name, "same", "left")
            .withColumn("exercise_id", F.coalesce("merged_into", "named", "stored_exercise_id"))
            .join(names, "exercise_id", "left")
            .select(*workout_sets.columns, "stored_exercise_id", "catalog_name"))
