"""Influence of the vertices of a weighted undirected network.

A vertex hands most of its influence to its neighbours, by the weight of the
links, and the rest to everyone alike.  The steps towards the balance are
sped up by Chebyshev's weights, which take about a third of the plain steps.
Every step is one join and one partial sum over the links, and is checkpointed,
so a lost executor repeats one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import checkpointed


def network_influence(vertices: DataFrame, links: DataFrame, *, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """Influence of every vertex: (id, influence); all of them sum to 1.

    ``vertices`` has a column ``id`` without repeats; ``links`` has (a, b,
    weight), each pair of different vertices once, with a positive weight.
    Vertices without a link share what they hold with everyone and so have
    equal influence.  Each result is within ``error`` of the exact one, as a
    share of it.
    """
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight"))
    totals = checkpointed(both.groupBy("src").agg(F.sum("weight").cast("double").alias("total")))
    linked, weight = totals.agg(F.count(F.lit(1)), F.sum("total")).first()
    everyone = vertices.count()
    if not linked:
        return vertices.select("id", F.lit(1 / max(1, everyone)).alias("influence"))
    base = (1 - damping) / (everyone - damping * (everyone - linked))

    shares = checkpointed(both.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")))
    held = 1 - (everyone - linked) * base
    guess = F.lit(base) + F.col("total") * ((held - linked * base) / weight)
    state = totals.select(F.col("src").alias("id"), "total", guess.alias("value"), F.lit(0.0).alias("before"))
    pace = 1.0
    while True:
        given = (shares.join(state.select(F.col("id").alias("src"), "value"), "src")
                 .groupBy(F.col("dst").alias("id")).agg((F.sum(F.col("share") * F.col("value")) * damping + base).alias("balance")))
        state = checkpointed(state.join(given, "id"))
        # If no vertex is off by more than a multiple of its links' weight, the
        # exact result lies within that multiple divided by 1 - damping.
        off, light = state.agg(F.max(F.abs(F.col("balance") - F.col("value")) / F.col("total")),
                               F.max(F.col("total") / F.abs("balance"))).first()
        if off * light * damping / (1 - damping) <= error:
            break
        state = state.select("id", "total", (pace * (F.col("balance") - F.col("before")) + F.col("before")).alias("value"),
                             F.col("value").alias("before"))
        pace = 1 / (1 - damping ** 2 * (pace / 4 if pace > 1 else 1 / 2))
    return vertices.join(state.select("id", "balance"), "id", "left").select(
        "id", F.coalesce("balance", F.lit(base)).alias("influence"))
