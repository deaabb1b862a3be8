"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors forms a graph that links each to its nearest
neighbours.  The graph is cut into partitions of equal size with as few links
between them as possible.  A small classifier then learns from a vector alone in
which partitions its neighbours lie.  It deals all vectors into the partitions,
and sends each query to those that are likely to hold its neighbours; there the
vectors are compared exactly.

Queries visit as many partitions as their probabilities ask for: few where the
data fall into clusters, most of them where the vectors are spread evenly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.columns import named
from recordflow.llm.vector_blocks import searched
from recordflow.llm.vector_search import as_matrix
from recordflow.session import checkpointed
from recordflow.sources.tables import read_table

#: Most vectors that the partitions are learned from.
SAMPLE = 8192
#: Rows of the table for each partition, and the most partitions.
PARTITION_ROWS, PARTITIONS = 2048, 64
#: Probability, summed over the partitions that a query visits.
COVERED = 0.98
LINKS, HIDDEN, ROUNDS, EPOCHS, BATCH, SEED = 16, 128, 15, 30, 256, 7


class Router(NamedTuple):
    """A classifier with one hidden layer."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def activate(self, points: np.ndarray) -> np.ndarray:
        return np.maximum(points @ self.hidden + self.hidden_bias, 0)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Of each partition, for vectors of length 1 and the width learned from."""
        scores = self.activate(points) @ self.out + self.out_bias
        odds = np.exp(scores - scores.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def directions(points: np.ndarray, width: int) -> np.ndarray:
    """Rows scaled to length 1, ``width`` components wide."""
    points = np.pad(points[:, :width], ((0, 0), (0, max(0, width - points.shape[1]))))
    # Scaled by the largest component first, squares of tiny or huge ones stay numbers.
    points = points / np.maximum(np.abs(points).max(1, initial=0, keepdims=True), np.finfo(float).tiny)
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), np.finfo(float).tiny)


def neighbour_graph(points: np.ndarray, links: int) -> np.ndarray:
    """Rows of the ``links`` nearest other points of each point."""
    found = []
    for start in range(0, len(points), 256):
        near = points[start:start + 256] @ points.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        found.append(np.argpartition(-near, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def _dealt(gain: np.ndarray, room: int) -> np.ndarray:
    """Each row's column of greatest gain that has room left; rows with most to
    lose choose first."""
    wishes = np.argsort(-gain, axis=1, kind="stable")
    best = np.take_along_axis(gain, wishes[:, :2], 1)
    left, chosen = np.full(gain.shape[1], room), np.zeros(len(gain), int)
    for row in np.argsort(best[:, 1] - best[:, 0], kind="stable"):
        chosen[row] = next(column for column in wishes[row] if left[column])
        left[chosen[row]] -= 1
    return chosen


def balanced_partition(points: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each point: none holds over 1.05 times its share, and few
    links of ``near`` cross from one to another.  Points start with close ones
    and then move to where most of their neighbours are."""
    size, room = len(points), -(-len(points) * 21 // (parts * 20))
    own, other = np.repeat(np.arange(size), near.shape[1]), near.ravel()
    part = best = _dealt(points @ points[np.random.default_rng(SEED).permutation(size)[:parts]].T, room)
    cut = lambda part: np.count_nonzero(part[own] != part[other])
    for _ in range(ROUNDS):
        votes = np.bincount(np.r_[own * parts + part[other], other * parts + part[own]], minlength=size * parts)
        votes = votes.reshape(size, parts)
        votes[np.arange(size), part] += 2
        part = _dealt(votes, room)
        best = min(best, part, key=cut)
    return best


def learned_router(points: np.ndarray, parts: int) -> Router:
    """Classifier of points of length 1 into ``parts`` partitions."""
    draw = np.random.default_rng(SEED)
    size, width = points.shape
    near = neighbour_graph(points, min(LINKS, size - 1))
    part = balanced_partition(points, near, parts)
    wanted = np.zeros((size, parts))
    np.add.at(wanted, (np.repeat(np.arange(size), near.shape[1]), part[near].ravel()), 0.5 / near.shape[1])
    wanted[np.arange(size), part] += 0.5
    model = Router(draw.normal(size=(width, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, parts)), np.zeros(parts))
    mean, square = ([np.zeros_like(weight) for weight in model] for _ in range(2))
    steps = [rows for _ in range(EPOCHS) for rows in np.array_split(draw.permutation(size), -(-size // BATCH))]
    for step, rows in enumerate(steps, 1):
        active = model.activate(points[rows])
        error = (model.probabilities(points[rows]) - wanted[rows]) / len(rows)
        back = error @ model.out.T * (active > 0)
        rate = 2e-3 * (1 - step / (len(steps) + 1))
        for weight, slope, m, s in zip(model, [points[rows].T @ back, back.sum(0), active.T @ error, error.sum(0)], mean, square):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope ** 2 - s)
            weight -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


def _likely(vector: Column, router: Router | None, covered: float) -> Column:
    """The most probable partitions, until they hold ``covered`` of the
    probability; at least one."""

    def choose(vectors: pa.Array) -> pa.Array:
        if router is None:
            return pa.array([[0]] * len(vectors), pa.list_(pa.int32()))
        odds = router.probabilities(directions(as_matrix(vectors), len(router.hidden)))
        order = np.argsort(-odds, axis=1, kind="stable")
        sorted_odds = np.take_along_axis(odds, order, 1)
        count = np.maximum((np.cumsum(sorted_odds, axis=1) - sorted_odds < covered).sum(1), 1)
        return pa.array([row[:n] for row, n in zip(order, count)], pa.list_(pa.int32()))

    return F.arrow_udf(choose, "array<int>")(vector)


def exact_cosines(query: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Cosine between a vector and each row.  Equal rows get equal values,
    which a product of matrices doesn't promise."""
    lengths = np.sqrt((points * points).sum(1)) * np.sqrt((query * query).sum())
    return (points * query).sum(1) / lengths


def nearest_in_block(asked: pa.Table, given: pa.Table, k: int) -> pa.Table:
    """The ``k`` given vectors of largest cosine for every one asked."""
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if asked.num_rows and given.num_rows:
        queries, points = as_matrix(asked["vector"]), as_matrix(given["vector"])
        width = max(queries.shape[1], points.shape[1])
        queries, points = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, points))
        ids, own = np.asarray(given["id"]), np.asarray(asked["id"])
        close = directions(points, width).T
        for start in range(0, len(queries), 256):
            rough = directions(queries[start:start + 256], width) @ close
            rough[own[start:start + 256, None] == ids] = -2
            last = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            for row, (scores, least) in enumerate(zip(rough, last), start):
                # Whatever rounding could bring among the best is measured again.
                at = np.flatnonzero((scores >= least - 1e-9) & (scores > -1.5))
                exact = exact_cosines(queries[row], points[at])
                best = np.lexsort((ids[at], -exact))[:k]
                found.append((np.full(len(best), own[row]), ids[at[best]], exact[best]))
    return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))


def nearest_neighbours(queries: DataFrame, data: DataFrame, k: int, *, covered: float = COVERED) -> DataFrame:
    """About the ``k`` vectors of largest cosine for every query.

    Both tables have (id, vector), the vector being an array of doubles.
    Returns (query_id, rank, vec_id, score); ties go to the smaller id, and a
    query never finds its own id.  Some neighbours may be missing, fewer the
    higher ``covered`` is; the scores are exact.  Rows with a null id or a
    vector that is null, zero or holds a null, an infinity or no number take no
    part; repeated rows count once; missing components count as zero.  A query
    gets fewer rows if fewer vectors are found.
    """
    fits = (F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
            & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    data, queries = (table.filter(fits).select("id", "vector").distinct() for table in (data, queries))
    rows, width = data.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    parts, router = int(min(PARTITIONS, rows // PARTITION_ROWS)), None
    if parts > 1:
        sample = data.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
        router = learned_router(directions(as_matrix(sample["vector"]), width), parts)
    parts = max(parts, 1)
    placed = checkpointed(data.withColumn("cell", F.get(_likely(F.col("vector"), router, 0), F.lit(0))))
    visits = checkpointed(queries.withColumn("cell", F.explode(_likely(F.col("vector"), router, covered))))
    found = searched(visits, placed, parts, lambda asked, given: nearest_in_block(asked, given, k),
                     "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def closest_embeddings(spark: SparkSession, tables_dir: str, *, every: int = 50, k: int = 5) -> DataFrame:
    """About the 5 embeddings of largest cosine for each fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), named("embedding").cast("array<double>").alias("vector"))
    return nearest_neighbours(vectors.filter(F.col("id") % every == 0), vectors, k)
