"""Connected components of graphs on which labels travel slowly."""

from __future__ import annotations

import random

from recordflow.operators.components import connected_components


def components(spark, edges):
    table = spark.createDataFrame(edges, "src bigint, dst bigint")
    found = connected_components(table.selectExpr("src as id"), table).collect()
    return {row.id: (row.component, row.size) for row in found}


def test_long_chain_in_falling_order_is_one_component(spark):
    n = 1000
    order = [0, *range(n - 1, 0, -1)]
    assert set(components(spark, list(zip(order, order[1:]))).values()) == {(0, n)}


def test_shuffled_chains_stay_apart(spark):
    vertices = list(range(600))
    random.Random(5).shuffle(vertices)
    first, second = vertices[:400], vertices[400:]
    found = components(spark, list(zip(first, first[1:])) + list(zip(second, second[1:])))
    assert {found[v] for v in first} == {(min(first), 400)}
    assert {found[v] for v in second} == {(min(second), 200)}


def test_no_edges(spark):
    assert components(spark, []) == {}
