"""Near-duplicate titles: pairs and clusters of items whose normalized
title word sets are nearly the same (Jaccard similarity at least 0.8).

The pairs come from an exact prefix-filtered similarity join (see
``recordflow.operators.similarity``), so none is missed, and clusters are
the connected components of those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.items import text_of
from recordflow.functions.text import normalized_words
from recordflow.operators.components import connected_components
from recordflow.operators.similarity import identical_groups, similar_set_pairs
from recordflow.session import checkpointed
from recordflow.sources.tables import read_table

ITEMS_TABLE = "citation_items"
# Jaccard threshold as a fraction, compared in integers.
THRESHOLD = (4, 5)


def title_sets(items: DataFrame) -> DataFrame:
    """(id, tokens): each item's distinct normalized title words; items
    without words are left out."""
    words = F.array_distinct(normalized_words(text_of("item", "title")))
    return (items.select(F.col("citation_code").alias("id"), words.alias("tokens"))
            .filter(F.size("tokens") > 0))


def near_duplicate_pairs(items: DataFrame, threshold: tuple[int, int] = THRESHOLD) -> DataFrame:
    """(code_a, code_b, jaccard) for every pair of items whose title word
    sets have Jaccard similarity at least the threshold."""
    from recordflow.operators.similarity import similar_pairs

    pairs = similar_pairs(title_sets(items), *threshold)
    return pairs.select(F.col("id_a").alias("code_a"), F.col("id_b").alias("code_b"), "jaccard")


def near_duplicate_clusters(items: DataFrame, threshold: tuple[int, int] = THRESHOLD) -> DataFrame:
    """(citation_code, cluster, size) for items in clusters of two or more
    near-duplicate titles; cluster is the smallest code in the cluster."""
    groups = checkpointed(identical_groups(title_sets(items)))
    reps = groups.filter(F.col("id") == F.col("rep")).select("rep", "tokens")
    edges = checkpointed(similar_set_pairs(reps, *threshold).select(F.col("rep_a").alias("src"), F.col("rep_b").alias("dst")))
    # Most titles have no near-duplicate and form a component of their own.
    components = connected_components(edges.select(F.col("src").alias("id")), edges)
    items_in = (groups.select("id", "rep")
                .join(components.select(F.col("id").alias("rep"), "component"), "rep", "left")
                .withColumn("component", F.coalesce("component", "rep")))
    sizes = items_in.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (items_in.join(sizes.filter(F.col("size") >= 2), "component")
            .select(F.col("id").alias("citation_code"), F.col("component").alias("cluster"), "size"))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_pairs(read_table(spark, tables_dir, ITEMS_TABLE))


def duplicate_title_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_clusters(read_table(spark, tables_dir, ITEMS_TABLE))
