"""Connected components of an undirected graph held as DataFrames.

Every vertex starts with its own id as label.  Each round offers the label of
a neighbour's label to the vertex and to the vertex's own label, so whole
clusters join at once, and then replaces labels by their labels.  Labels only
decrease and stay inside the component; when none changes, every vertex carries
the smallest id of its component.  The number of rounds grows with the
logarithm of the graph's size, for long chains too.

The labels are checkpointed every round, so a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import checkpointed


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every vertex.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (either direction; self-loops and repeats are fine; endpoints missing
    from ``vertices`` are added).  Returns (id, component, size): component
    is the smallest id of the component, size its number of vertices.
    """
    links = edges.filter(F.col("src") != F.col("dst"))
    both = checkpointed(links.select(F.col("src").alias("a"), F.col("dst").alias("b"))
                        .unionByName(links.select(F.col("dst").alias("a"), F.col("src").alias("b")))
                        .distinct())
    ids = vertices.select("id").unionByName(both.select(F.col("a").alias("id"))).distinct()
    labels = checkpointed(ids.select("id", F.col("id").alias("label")))
    changed = both.count()
    while changed:
        further = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        reached = labels.join(further, "label")
        offers = (both.join(reached.select(F.col("id").alias("b"), F.col("further").alias("offer")), "b")
                  .groupBy("a").agg(F.min("offer").alias("offer"))
                  .join(labels.select(F.col("id").alias("a"), "label"), "a")
                  .select(F.explode(F.array("a", "label")).alias("id"), "offer")
                  .groupBy("id").agg(F.min("offer").alias("offer")))
        after = checkpointed(
            reached.join(offers, "id", "left")
            .select("id", "label", F.least("label", "further", F.coalesce("offer", "label")).alias("new")))
        changed = after.filter(F.col("new") != F.col("label")).count()
        labels = after.select("id", F.col("new").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")
