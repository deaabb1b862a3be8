"""Influence in a network against the solved linear system."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recordflow.operators.influence import network_influence
from recordflow.plans.items import author_influences, coauthor_pairs


def solved(n: int, links: dict[tuple[int, int], int]) -> np.ndarray:
    weights = np.zeros((n, n))
    for (a, b), weight in links.items():
        weights[a, b] = weights[b, a] = weight
    total = weights.sum(0)
    spread = np.where(total > 0, weights / np.where(total > 0, total, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))


@pytest.mark.parametrize("kind", ["random", "star", "none"])
def test_influence_equals_the_solved_system(spark, kind):
    draw, n = random.Random(4), 60
    links = {"random": {tuple(sorted(draw.sample(range(n - 5), 2))): draw.randint(1, 9) for _ in range(90)},
             "star": {(0, i): 1 + i % 3 for i in range(1, n - 5)}, "none": {}}[kind]
    found = network_influence(spark.range(n), spark.createDataFrame([(a, b, w) for (a, b), w in links.items()],
                                                                     "a bigint, b bigint, weight bigint")).collect()
    values = np.array([r.influence for r in sorted(found)])
    assert len(found) == n and values == pytest.approx(solved(n, links), rel=2e-4)
    assert values.sum() == pytest.approx(1, rel=1e-3)


def test_authors_of_odd_items(spark):
    # Made-up items: a lone author, no authors, a repeated name, and a table without rows.
    rows = [("1", "A; B; C"), ("2", "A; B"), ("3", "D"), ("4", None), ("5", "A; A")]
    items = spark.createDataFrame(rows, "citation_code string, authors string").selectExpr(
        "citation_code", "map('authors', struct(authors as S, string(null) as N)) as item")
    pairs = {(r.author_a, r.author_b): r.n_items for r in coauthor_pairs(items).collect()}
    assert pairs == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}
    found = {r.author: r.influence for r in author_influences(items).collect()}
    expected = solved(4, {(0, 1): 2, (0, 2): 1, (1, 2): 1})
    assert [found[name] for name in "ABCD"] == pytest.approx(expected.tolist(), rel=2e-4)
    assert author_influences(items.limit(0)).collect() == []
