"""Topic tags that often occur together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.items import text_of
from recordflow.functions.text import tag_names
from recordflow.session import checkpointed
from recordflow.sources.tables import read_table


def frequent_sets(items: DataFrame, share: float = 0.001) -> DataFrame:
    """Sets of two or more tags that at least ``share`` of the tagged items
    carry: (tag_set, n_tags, n_items, lift).

    ``lift`` compares the set's share of the items with what it would be if its
    tags were spread independently.  The sets come from frequent-pattern trees,
    built for groups of tags in parallel.
    """
    tags = checkpointed(items.select(F.array_distinct(tag_names(text_of("item", "tags"))).alias("items"))
                        .filter(F.size("items") > 0))
    total = tags.count()
    # The share is meant as written: 0.1 of 30 items is 3, not a little more.
    least = max(1, math.ceil(Fraction(str(share)) * total))
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(tags)
    found = checkpointed(model.freqItemsets.withColumn("items", F.array_sort("items")))
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("tag"), (F.col("freq") / total).alias("own"))
    return (found.filter(F.size("items") > 1).select("items", "freq", F.explode("items").alias("tag")).join(single, "tag")
            .groupBy("items", "freq").agg(F.product("own").alias("chance"))
            .select(F.array_join("items", "; ").alias("tag_set"), F.size("items").alias("n_tags"),
                    F.col("freq").alias("n_items"), (F.col("freq") / total / F.col("chance")).alias("lift")))


def frequent_tag_sets(spark: SparkSession, tables_dir: str, *, share: float = 0.001) -> DataFrame:
    return frequent_sets(read_table(spark, tables_dir, "citation_items"), share)
