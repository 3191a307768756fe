"""Connected groups of exercise names that substitute for one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.components import connected_components
from platewise.functions.parsing import trim_space


def name_key(text) -> F.Column:
    return F.lower(trim_space(text))


def present(col: str) -> F.Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def substitution_edges(workout_sets: DataFrame, exercises: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (normalized names) and undirected edges from logged sets and the catalog."""
    catalog = exercises.select("exercise_id", name_key(F.col("name")).alias("catalog_name"))
    sets = workout_sets.select(
        name_key(F.col("exercise_name")).alias("a"), name_key(F.col("alternative_for")).alias("alt"),
        "is_alternative", "exercise_id")
    sets = sets.join(catalog, "exercise_id", "left")
    pairs = sets.select("a", "alt", "is_alternative", "catalog_name").distinct()
    nodes = (pairs.select(F.col("a").alias("name"))
             .unionByName(pairs.select(F.col("alt").alias("name")))
             .unionByName(pairs.select(F.col("catalog_name").alias("name")))
             .filter(present("name")).distinct())
    one_way = (pairs.filter(present("a") & present("catalog_name"))
               .select(F.col("a").alias("src"), F.col("catalog_name").alias("dst"))
               .unionByName(pairs.filter(present("a") & present("alt")
                                         & F.coalesce(F.col("is_alternative"), F.lit(False)))
                            .select(F.col("a").alias("src"), F.col("alt").alias("dst"))))
    edges = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return nodes, edges.filter(F.col("src") != F.col("dst")).distinct()


def exercise_substitution_groups(workout_sets: DataFrame, exercises: DataFrame) -> DataFrame:
    nodes, edges = substitution_edges(workout_sets, exercises)
    linked = connected_components(edges).withColumnsRenamed({"node": "name", "component": "group_key"})
    groups = nodes.join(linked, "name", "left").withColumn(
        "group_key", F.coalesce("group_key", "name"))
    sizes = groups.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_key").select("name", "group_key", "group_size")
