"""Hard negatives: vectors of another label that score nearly as high as a match.

Every vector is rotated by one random rotation and stored as a few one-bit codes.
The first code holds the signs of the rotated components; its alignment is the
length of the vector along the direction of these signs.  Each further code
describes what the codes before it leave over.  The product of two vectors is
then estimated by counting common bits, and the lengths of what both leave over
bound its error (Cauchy-Schwarz).  The bounds are certain: a vector whose
interval lies outside the wanted scores is never read again, and the others are
scored in whole numbers.  The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.vector_blocks import searched
from recordflow.llm.vector_search import as_matrix
from recordflow.session import checkpointed

#: One-bit codes of a vector.  A single one leaves over more than half of its length.
CODES = 4
#: Binary digits of a query's rotated components.
DIGITS = 8
#: Cells that labels are dealt into.
LABEL_CELLS = 64
SEED = 11


def rotation(width: int) -> np.ndarray:
    """The same random rotation each time."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, width)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def encoded(points: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of each point (packed signs), their alignments, and the length
    that all codes together leave over."""
    rest = np.pad(points, ((0, 0), (0, len(turn) - points.shape[1]))) @ turn
    codes, aligned = [], []
    for _ in range(CODES):
        signs = rest >= 0
        along = np.abs(rest).mean(1)
        codes.append(_words(signs))
        aligned.append(along)
        rest = rest - np.where(signs, along[:, None], -along[:, None])
    return np.stack(codes, 1), np.stack(aligned, 1), np.linalg.norm(rest, axis=1)


class Estimator:
    """Bounds for the products of queries with encoded vectors."""

    def __init__(self, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray, turn: np.ndarray):
        self.codes, self.aligned, self.rest, self.turn = codes, aligned, rest, turn
        self.ones = np.bitwise_count(codes).sum(-1, dtype=np.int32)
        # The codes' own vector is at most this long.
        self.length = aligned.sum(1) * np.sqrt(len(turn))

    def interval(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible product of the query with each vector."""
        width = len(self.turn)
        turned = np.pad(query, (0, width - len(query))) @ self.turn
        low = turned.min()
        step = max((turned.max() - low) / ((1 << DIGITS) - 1), np.finfo(float).tiny)
        digits = np.rint((turned - low) / step).astype(np.int64)
        planes = _words((digits >> np.arange(DIGITS)[:, None]) & 1 == 1)
        common = np.zeros(self.ones.shape, np.int32)
        for power, plane in enumerate(planes):
            common += np.bitwise_count(self.codes & plane).sum(-1, dtype=np.int32) << power
        products = low * (2 * self.ones - width) + step * (2 * common - digits.sum())
        middle = (products * self.aligned).sum(1)
        missed = np.linalg.norm(turned - (low + step * digits))
        # Products are whole numbers: one more covers the rounding of all of this.
        half = np.linalg.norm(turned) * self.rest + missed * self.length + 1
        return middle - half, middle + half


def _codes(vector: Column, width: int) -> Column:
    """The codes of a vector as a struct."""
    kind = pa.struct([("codes", pa.list_(pa.int64())), ("aligned", pa.list_(pa.float64())), ("rest", pa.float64())])
    turn = rotation(width)

    def encode(vectors: pa.Array) -> pa.Array:
        codes, aligned, rest = encoded(as_matrix(vectors), turn)
        flat = codes.reshape(len(codes), -1).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(list(flat), pa.list_(pa.int64())), pa.array(list(aligned), pa.list_(pa.float64())), pa.array(rest)],
            fields=list(kind))

    return F.arrow_udf(encode, "struct<codes:array<bigint>,aligned:array<double>,rest:double>")(vector)


class Block:
    """Encoded vectors that meet a block of queries."""

    def __init__(self, given: pa.Table, width: int):
        self.ids, self.labels = np.asarray(given["id"]), np.asarray(given["label"])
        points = as_matrix(given["vector"]).astype(np.int64)
        self.points = np.pad(points, ((0, 0), (0, width - points.shape[1])))
        codes = np.stack(given["codes"].to_numpy()).view(np.uint64)
        self.estimator = Estimator(codes.reshape(len(codes), CODES, -1), np.stack(given["aligned"].to_numpy()),
                                   np.asarray(given["rest"]), rotation(width))

    def best(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray, k: int,
             least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` highest products from ``least`` to
        ``most`` among the allowed rows, given bounds of all products."""
        sure = low[allowed & (low >= least) & (high <= most)]
        if len(sure) >= k:
            least = max(least, np.partition(sure, -k)[-k])
        open_ = np.flatnonzero(allowed & (high >= least) & (low <= most))
        scores = self.points[open_] @ query
        fits = (scores >= least) & (scores <= most)
        open_, scores = open_[fits], scores[fits]
        order = np.lexsort((self.ids[open_], -scores))[:k]
        return open_[order], scores[order]


def _whole(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    points = as_matrix(vectors).astype(np.int64)
    return np.pad(points, ((0, 0), (0, width - points.shape[1])))


def _columns(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names)


def hard_negatives(anchors: DataFrame, data: DataFrame, *, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For every anchor its best ``positives`` of the same label, and for each
    the best ``negatives`` of other labels whose score lies between the two
    percentages of the positive's.

    Both tables have (id, label, vector), the vector being an array of whole
    numbers; scores are inner products, ties go to the smaller id.  Returns
    (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Rows with a null anywhere take no part; repeated rows
    count once; missing components count as zero; an anchor is never its own
    positive.  Anchors without positives, and positives without negatives in
    that range, give no row.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull())
    own = F.pmod(F.xxhash64("label"), F.lit(LABEL_CELLS)).cast("int").alias("cell")
    data, anchors = (table.select("id", F.col("label").cast("bigint"), "vector").filter(whole).distinct()
                     for table in (data, anchors))
    width = max(data.agg(F.max(F.size("vector"))).first()[0] or 1, anchors.agg(F.max(F.size("vector"))).first()[0] or 1)
    data = checkpointed(data.select("*", own, _codes(F.col("vector"), width).alias("code"))
                        .select("id", "label", "vector", "cell", "code.*"))
    anchors = checkpointed(anchors.select("*", own))

    def matches(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and given.num_rows:
            block = Block(given, width)
            for anchor, label, query in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), _whole(asked["vector"], width)):
                allowed = (block.labels == label) & (block.ids != anchor)
                rows, scores = block.best(query, *block.estimator.interval(query), allowed, positives)
                found.append((np.full(len(rows), anchor), block.ids[rows], scores))
        return _columns(found, ["anchor_id", "positive_id", "positive_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matched = (searched(anchors, data, LABEL_CELLS, matches, "anchor_id bigint, positive_id bigint, positive_score bigint")
               .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
               .groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("matches")))
    everywhere = lambda table: table.withColumn("cell", F.lit(0))
    visits = checkpointed(everywhere(anchors).join(matched, "id"))

    def others(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and given.num_rows:
            block = Block(given, width)
            queries = _whole(asked["vector"], width)
            for row, query in zip(asked.drop_columns(["vector"]).to_pylist(), queries):
                low, high = block.estimator.interval(query)
                allowed = block.labels != row["label"]
                for match, score in (pair.values() for pair in row["matches"]):
                    # The bounds in whole numbers: least_percent% rounded up, most_percent% rounded down.
                    rows, scores = block.best(query, low, high, allowed, negatives,
                                              -(-least_percent * score // 100), most_percent * score // 100)
                    found.append((np.full(len(rows), row["id"]), np.full(len(rows), match), block.ids[rows],
                                  np.full(len(rows), score), scores))
        return _columns(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    return (searched(visits, everywhere(data), 1, others,
                     "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
