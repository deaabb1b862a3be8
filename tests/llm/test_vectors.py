"""Operators on vectors against brute force.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import hard_negatives, nearest_neighbours, vector_blocks, whitening

VECTORS = "id bigint, vector array<bigint>"


def table_of(spark, vectors, schema=VECTORS, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(int(i), np.asarray(v).tolist()) for i, v in zip(ids, vectors)], schema)


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(1)
    points = draw.integers(-50, 50, (400, 6)) @ draw.integers(-3, 4, (6, 6)) + 1_000_000
    points[:, 5] = 1_000_007
    points[10:30] = points[10]
    table = table_of(spark, points).repartition(5)
    fit = whitening.fit_whitening(table.select("vector"), 32)
    variances, axes = np.linalg.eigh(np.cov(points.T.astype(float), bias=True))
    real = [i for i in np.argsort(-variances) if variances[i] > 1e-6]
    assert fit.rows == 400 and len(fit.explained) == len(real) <= 5
    assert fit.explained == pytest.approx(variances[real] / variances.sum())
    rows = table.select("id", whitening.whitened(F.col("vector"), fit).alias("w")).select("id", "w.*").collect()
    wanted = (points - points.mean(0)) @ axes[:, real] / np.sqrt(variances[real])
    for row in rows:
        assert np.abs(row.components) == pytest.approx(np.abs(wanted[row.id]), abs=1e-8)
        away = [400 * int(x) - int(s) for x, s in zip(points[row.id], points.sum(0))]
        assert int(row.deviation) == sum(x * x for x in away)
    parts = spark.createDataFrame([(r.components,) for r in rows], "components array<double>")
    assert whitening.identity_error(parts, fit) < 1e-9


def test_whitening_of_large_numbers_stays_exact(spark):
    points = [[2 ** 52, 1], [-(2 ** 52), 2], [2 ** 52 - 1, 4]]
    fit = whitening.fit_whitening(table_of(spark, points).select("vector"), 2)
    row = table_of(spark, points).select(whitening.whitened(F.col("vector"), fit).alias("w")).first()
    assert int(row.w.deviation) == (3 * 2 ** 52 - (2 ** 52 - 1)) ** 2 + (3 - 7) ** 2


def test_whitening_of_nothing(spark):
    assert whitening.fit_whitening(spark.createDataFrame([], "vector array<bigint>")) is None
    alike = whitening.fit_whitening(table_of(spark, [[3, 4]] * 5).select("vector"))
    assert alike.axes.shape == (2, 0)
    assert whitening.identity_error(table_of(spark, []).select("vector"), alike) == 0


def test_every_visitor_meets_every_vector_once(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "DATA_BLOCK", 7)
    monkeypatch.setattr(vector_blocks, "QUERY_BLOCK", 3)
    import pyarrow as pa

    def pairs(asked, given):
        met = [(a, b) for a in asked["id"].to_pylist() for b in given["id"].to_pylist()]
        return pa.table({"a": pa.array([m[0] for m in met], pa.int64()), "b": pa.array([m[1] for m in met], pa.int64())})

    data = spark.range(60).withColumn("cell", F.when(F.col("id") < 40, 0).otherwise(2))
    visits = spark.range(100, 120).withColumn("cell", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    met = vector_blocks.searched(visits, data, 3, pairs, "a bigint, b bigint").collect()
    assert sorted((r.a, r.b) for r in met) == [(a, b) for a in range(100, 120) for b in range(60)]


def test_intervals_hold_every_product():
    draw = np.random.default_rng(2)
    for width in (3, 64, 100):
        points = np.concatenate([draw.integers(-90, 90, (200, width)), np.zeros((1, width), int), np.eye(width, dtype=int)[:1] * 256])
        turn = hard_negatives.rotation(width)
        bounds = hard_negatives.Estimator(*hard_negatives.encoded(points.astype(float), turn), turn)
        for query in points[-20:]:
            low, high = bounds.interval(query)
            products = points @ query
            assert (low <= products).all() and (products <= high).all()
            lengths = np.linalg.norm(points, axis=1) * np.linalg.norm(query)
            assert np.median(high - low) <= 0.5 * np.median(lengths) + 2.1


def test_hard_negatives_by_brute_force(spark):
    draw = np.random.default_rng(3)
    points = draw.integers(-9, 10, (300, 8)) + 4 * draw.integers(0, 2, (300, 1))
    points[40:70] = points[40]
    points[70] = 0
    labels = draw.integers(0, 4, 300)
    schema = "id bigint, label int, vector array<bigint>"
    rows = [(i, int(label), p.tolist()) for i, (label, p) in enumerate(zip(labels, points))]
    odd = [(900, None, [1] * 8), (901, 1, None), (902, 1, [None] + [1] * 7), (None, 1, [1] * 8)]
    table = spark.createDataFrame(rows + rows[:50] + odd, schema)
    found = hard_negatives.hard_negatives(table.filter("id % 10 = 0"), table).collect()
    wanted = set()
    for anchor in range(0, 300, 10):
        scores = points @ points[anchor]
        order = np.lexsort((np.arange(300), -scores))
        for match in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            near = [i for i in order if labels[i] != labels[anchor]
                    and 50 * scores[match] <= 100 * scores[i] <= 95 * scores[match]][:3]
            wanted |= {(anchor, match, n, i, scores[match], scores[i]) for n, i in enumerate(near, 1)}
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).collect() == []


def test_few_vectors_find_all_neighbours_in_order(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(200, 5))
    points[20:60] = points[20]
    schema = "id bigint, vector array<double>"
    odd = spark.createDataFrame([(900, None), (901, [0.0] * 5), (902, [None, 1.0]), (903, [float("nan")] * 5),
                                 (904, [float("inf")] + [0.0] * 4), (None, [1.0] * 5)], schema)
    table = table_of(spark, points, schema).unionByName(odd)
    found = nearest_neighbours.nearest_neighbours(
        table.filter("id % 9 = 0 or id > 899"), table.unionByName(table), 6).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert len(found) == len(got) == 23 * 6
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    for i in range(0, 200, 9):
        scores = np.round(unit @ unit[i], 12)
        best = [k for k in np.lexsort((np.arange(200), -scores)) if k != i][:6]
        assert [got[i, n][0] for n in range(1, 7)] == best
        assert [got[i, n][1] for n in range(1, 7)] == pytest.approx(scores[best])
    assert nearest_neighbours.nearest_neighbours(table.limit(0), table.limit(0), 3).collect() == []


@pytest.mark.parametrize("spread, most_visits", [(0.15, 0.4), (10.0, 1.0)])
def test_recall_over_learned_partitions(spark, monkeypatch, spread, most_visits):
    """Clusters need few visits; vectors without any still reach the recall."""
    monkeypatch.setattr(nearest_neighbours, "PARTITION_ROWS", 250)
    draw = np.random.default_rng(5)
    points = draw.normal(size=(30, 24))[draw.integers(0, 30, 3000)] + spread * draw.normal(size=(3000, 24))
    points[:400] = points[0] + 0.001 * draw.normal(size=(400, 24))
    table = table_of(spark, points, "id bigint, vector array<double>")
    found = nearest_neighbours.nearest_neighbours(table.filter("id % 20 = 0"), table, 5).collect()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = unit[::20] @ unit.T
    near[np.arange(150), np.arange(0, 3000, 20)] = -2
    wanted = {(20 * i, k) for i, row in enumerate(near) for k in np.argsort(-row)[:5]}
    assert len(wanted & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(wanted)
    router = nearest_neighbours.learned_router(unit[np.random.default_rng(0).permutation(3000)], 12)
    odds = -np.sort(-router.probabilities(unit), axis=1)
    visits = (odds.cumsum(1) - odds < nearest_neighbours.COVERED).sum(1)
    assert visits.mean() <= most_visits * 12


def test_partitions_are_balanced():
    points = np.random.default_rng(6).normal(size=(1000, 8))
    points[:500] = points[0]
    points = nearest_neighbours.directions(points, 8)
    part = nearest_neighbours.balanced_partition(points, nearest_neighbours.neighbour_graph(points, 8), 6)
    assert np.bincount(part, minlength=6).max() <= 1.05 * 1000 / 6 + 1
