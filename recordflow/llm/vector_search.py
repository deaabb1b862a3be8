"""Exact top-k search by inner product with cover trees on both sides.

A node of a cover tree is a vector and a radius, a power of two, within which all
its members lie.  Its children are members more than half that radius apart, and
every member lies within half the radius of one.  For a node of queries and a
node of data the centres and radii bound every inner product between them; if even
that lies below the worst k-th score of the query node, the pair is skipped whole.
Members that are nearly all that far apart stay undivided: each would be a child of
its own, and one matrix product compares them all.

The top level of the tree, centres found in a bounded sample, deals the
vectors into cells, the more, the more vectors there are.  Every query first
searches its own cell, which gives it a k-th score to beat, and then only the cells
that can beat it.  Cells are worked on in blocks of bounded size, queries against
data; within a block both sides get a tree of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.columns import named
from recordflow.session import checkpointed
from recordflow.sources.tables import read_table

#: Vectors that the centres of the top level are chosen from, the most centres, and
#: the vectors for each.
SAMPLE, CELLS, CELL_ROWS = 4096, 512, 4096
#: Most data vectors and queries, on average, that meet in one task.
DATA_BLOCK, QUERY_BLOCK = 8192, 2048
#: Members that are not worth dividing, and the most children of a node.
LEAF, CHILDREN = 64, 16
#: Queries that are compared with an undivided node at once.
ROWS = 256
NONE = -(1 << 62)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes, flat = np.asarray(vectors.value_lengths()), np.asarray(vectors.flatten(), dtype=np.float64)
    matrix = np.zeros((len(sizes), max(sizes, default=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = flat
    return matrix


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def spread_centres(points: np.ndarray, most: int, least_radius: float = 0.0) -> np.ndarray:
    """Rows of points far from each other: always the one farthest from those
    chosen, until all points lie within ``least_radius`` of one."""
    chosen = [0]
    away = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < most and away.max() > least_radius:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return np.array(chosen)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the nearest centre of each point."""
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


class Node(NamedTuple):
    """Members of a subtree, by row, the first being its centre, and how far the
    others lie from it."""

    rows: np.ndarray
    centre: np.ndarray
    length: float
    radius: float
    children: list


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Tree over the points.  Levels at which a node would have itself as its
    only child are left out."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    away = np.linalg.norm(own - own[0], axis=1)
    radius = float(away.max())
    children = []
    if len(rows) > LEAF and radius > 0:
        # The next power of two below the radius: half of the node's own level.
        apart = 2.0 ** (np.ceil(np.log2(radius)) - 1)
        chosen = spread_centres(own, CHILDREN + 1, apart)
        if len(chosen) <= CHILDREN:
            part = nearest(own, own[chosen])
            part[chosen] = np.arange(len(chosen))
            pieces = [np.flatnonzero(part == p) for p in range(len(chosen))]
            children = [cover_tree(points, rows[np.concatenate([[c], piece[piece != c]])]) for c, piece in zip(chosen, pieces)]
    return Node(rows, own[0], float(np.linalg.norm(own[0])), radius, children)


class Best:
    """The k best candidates of each query so far: highest scores first, then
    smallest ids."""

    def __init__(self, ids: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.floor, self.k = ids, floor, k
        self.scores = np.full((len(ids), k), NONE, np.int64)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, repeats: int = 1) -> None:
        """Offer ``ids`` with their scores to the queries in ``rows``; no id stands
        among them more than ``repeats`` times."""
        scores = np.where(self.ids[rows][:, None] == ids, NONE, scores)
        floor, deep = self.floor[rows], self.k * repeats
        crowded = np.flatnonzero((scores >= floor[:, None]).sum(1) > deep)
        if len(crowded):
            # So many candidates hold k different ids, so lower ones can't be among the best.
            floor[crowded] = np.maximum(floor[crowded], np.partition(scores[crowded], -deep, axis=1)[:, -deep])
        q, d = np.nonzero((scores >= floor[:, None]) & (scores > NONE))
        if not len(q):
            return
        touched = np.unique(q)
        owner = np.concatenate([q, np.repeat(touched, self.k)])
        score = np.concatenate([scores[q, d], self.scores[rows[touched]].ravel()])
        found = np.concatenate([ids[d], self.found[rows[touched]].ravel()])
        order = np.lexsort((found, -score, owner))
        # Repeated rows take one place; empty places stay.
        sorted_ids = found[order]
        at = np.flatnonzero(sorted_ids[1:] == sorted_ids[:-1])
        one, next_one = order[at], order[at + 1]
        again = (owner[one] == owner[next_one]) & (score[one] == score[next_one]) & (score[one] > NONE)
        if again.any():
            order = np.delete(order, at[again] + 1)
        first = np.searchsorted(owner[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[rows[touched]], self.found[rows[touched]] = score[best], found[best]
        self.floor[rows[touched]] = np.maximum(self.floor[rows[touched]], score[best[:, -1]])


def dual_tree_search(queries: np.ndarray, best: Best, points: np.ndarray, ids: np.ndarray) -> None:
    """Offer every point to every query it could matter to."""
    queries, points = _same_width(queries, points)

    def bound(q: Node, d: Node) -> float:
        return float(q.centre @ d.centre) + q.length * d.radius + d.length * q.radius + q.radius * d.radius

    repeats = int(np.unique(ids, return_counts=True)[1].max())
    roots = cover_tree(queries), cover_tree(points)
    waiting = [(-bound(*roots), 0, roots)]
    pushed = 0
    while waiting:
        most, _, (q, d) = heapq.heappop(waiting)
        # Scores are whole numbers, so half of one covers rounding.
        if -most + 0.5 < best.floor[q.rows].min():
            continue
        if not q.children and not d.children:
            given = points[d.rows].T
            for rows in np.split(q.rows, range(ROWS, len(q.rows), ROWS)):
                best.add(rows, ids[d.rows], np.rint(queries[rows] @ given).astype(np.int64), repeats)
            continue
        split_data = d.children and (not q.children or d.radius >= q.radius)
        for pair in [(q, child) for child in d.children] if split_data else [(child, d) for child in q.children]:
            pushed += 1
            heapq.heappush(waiting, (-bound(*pair), pushed, pair))


def _cells(vector: Column, centres: np.ndarray) -> Column:
    """Cell of a vector, and its distance from the cell's centre."""
    kind = pa.struct([("cell", pa.int32()), ("away", pa.float64())])

    def assign(vectors: pa.Array) -> pa.Array:
        points, middle = _same_width(as_matrix(vectors), centres)
        cell = nearest(points, middle)
        away = np.linalg.norm(points - middle[cell], axis=1)
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(away)], fields=list(kind))

    return F.arrow_udf(assign, "struct<cell:int,away:double>")(vector)


def _reachable(vector: Column, own: Column, floor: Column, centres: np.ndarray, radii: np.ndarray) -> Column:
    """The other cells that may hold a score of at least ``floor``."""

    def reach(vectors: pa.Array, own: pa.Array, floor: pa.Array) -> pa.Array:
        points, middle = _same_width(as_matrix(vectors), centres)
        most = points @ middle.T + np.linalg.norm(points, axis=1)[:, None] * radii
        open_ = (most + 0.5 >= np.asarray(floor)[:, None]) & (radii >= 0)
        open_[np.arange(len(points)), np.asarray(own)] = False
        return pa.array([np.flatnonzero(row) for row in open_], pa.list_(pa.int32()))

    return F.arrow_udf(reach, "array<int>")(vector, own, floor)


def _searched(visits: DataFrame, data: DataFrame, sizes: np.ndarray, k: int) -> DataFrame:
    """Best k of each query among the data of the cell it visits."""
    visitors = np.zeros(len(sizes), np.int64)
    for row in visits.groupBy("cell").count().collect():  # at most one row per cell
        visitors[row["cell"]] = row["count"]
    pieces = lambda counts, most: F.array(*[F.lit(int(max(1, -(-n // most)))) for n in counts])
    blocks, groups = pieces(sizes, DATA_BLOCK), pieces(visitors, QUERY_BLOCK)
    part = lambda of: F.pmod(F.xxhash64("id"), F.get(of, F.col("cell"))).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.get(of, F.col("cell")) - 1))
    asked = visits.select("id", "vector", "floor", "cell", part(groups).alias("queries"), every(blocks).alias("block"))
    given = data.select("id", "vector", "cell", part(blocks).alias("block"), every(groups).alias("queries"))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        columns: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        if asked.num_rows and given.num_rows:
            ids = np.asarray(asked["id"])
            best = Best(ids, np.asarray(asked["floor"]).copy(), k)
            dual_tree_search(as_matrix(asked["vector"]), best, as_matrix(given["vector"]), np.asarray(given["id"]))
            real = best.scores > NONE
            columns = [np.repeat(ids, real.sum(1)), best.found[real], best.scores[real]]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    keys = ["cell", "block", "queries"]
    return asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_vectors(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have (id, vector), the vector being an array of whole numbers.
    Returns (query_id, rank, vec_id, score); ties go to the smaller id, and a
    query never finds its own id.  Rows with a null id, a null vector or a null
    component take no part; repeated rows count once; missing components count
    as zero.  A query gets fewer rows if there are fewer vectors.
    """
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    data, queries = data.filter(whole), queries.filter(whole)
    sample = data.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    points = as_matrix(pa.array([row[0] for row in sample], pa.list_(pa.int64())))
    cells = min(CELLS, 1 + data.count() // CELL_ROWS)
    centres = points[spread_centres(points, cells)] if len(points) else np.zeros((1, 1))
    placed = lambda table: checkpointed(
        table.select("id", "vector", _cells(F.col("vector"), centres).alias("at")).select("id", "vector", "at.*"))
    data, queries = placed(data), placed(queries)
    sizes, radii = np.zeros(len(centres), np.int64), np.full(len(centres), -1.0)
    for row in data.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect():
        sizes[row.cell], radii[row.cell] = row.n, row.radius

    own = queries.select("id", "vector", "cell", F.lit(NONE).cast("bigint").alias("floor"))
    near = checkpointed(_ranked(_searched(own, data, sizes, k), k))
    floors = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
    further = (own.drop("floor").join(floors, "id", "left")
               .withColumn("floor", F.coalesce("score", F.lit(NONE).cast("bigint")))
               .select("id", "vector", "floor",
                       F.explode(_reachable(F.col("vector"), F.col("cell"), F.col("floor"), centres, radii)).alias("cell")))
    far = _searched(checkpointed(further), data, sizes, k)
    return _ranked(near.drop("rank").unionByName(far), k).select("query_id", "rank", "vec_id", "score")


def quantized(vector: Column, steps: int) -> Column:
    """Components in whole steps of 1/steps, rounded down; null if the vector
    holds a null, an infinity or no number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("bigint")))


def nearest_embeddings(spark: SparkSession, tables_dir: str, *, every: int = 20, k: int = 20) -> DataFrame:
    """The 20 embeddings closest to each twentieth one, in steps of 1/64."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantized(named("embedding"), 64).alias("vector"))
    return top_vectors(vectors.filter(F.col("id") % every == 0), vectors, k)
