"""Whitening of embeddings with an exact covariance.

The covariance of two dimensions follows from variances alone: the variance of
their sum, less the variance of each, is twice their covariance.  So one kind of
aggregate is enough, the sum of squares of centred whole numbers, taken for every
dimension and for the sum of every two.  All of it stays in whole numbers, hence
no rounding and no dependence on the order of rows, up to one division per entry
of the matrix.

Each task sums over its rows and hands on one number per pair of dimensions;
the driver sees only the finished matrix, whose size depends on the width of a
vector, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.columns import named
from recordflow.llm.vector_search import as_matrix, quantized
from recordflow.sources.tables import read_table

#: Components whose variance is a smaller share of the largest one's are left out: their direction is chance.
LEAST_SHARE = 1e-12
DECIMAL = pa.decimal128(38, 0)


class Whitening(NamedTuple):
    """``rows`` vectors had these whole ``centre`` and exact ``rest`` (the sum
    of what the centre leaves).  ``axes`` project a centred vector on
    components of variance 1; ``explained`` are their shares of all variance."""

    rows: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """Whole numbers, as Python's own where sums up to ``largest`` would overflow."""
    return values.astype(np.int64).astype(np.int64 if largest < 1 << 62 else object)


def _padded(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _totals(vectors: DataFrame, width: int, centre: np.ndarray, pairs: bool, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the centred components; with ``pairs`` also the sums of squares
    of every dimension (diagonal) and of the sum of every two."""
    convert = (lambda x: Decimal(int(x))) if whole else float
    kind, of = (DECIMAL, object) if whole else (pa.float64(), float)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, squares = np.zeros(width, of), np.zeros((width, width), of)
        for batch in batches:
            own = _padded(as_matrix(batch.column(0)), width) - centre
            if whole:
                own = _exact(own, int(4 * np.abs(own).max(initial=0) ** 2) * (len(own) + 1))
            plain += own.sum(0).astype(of)
            for i in range(width if pairs else 0):
                both = own[:, i:] + own[:, i:i + 1]
                both[:, 0] = own[:, i]
                squares[i, i:] += (both * both).sum(0).astype(of)
        first, second = np.triu_indices(width if pairs else 0)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([np.arange(width), first]), pa.int32()),
            pa.array(np.concatenate([np.full(width, -1), second]), pa.int32()),
            pa.array([convert(x) for x in [*plain, *squares[first, second]]], kind)], ["i", "j", "total"])

    found = (vectors.mapInArrow(sums, f"i int, j int, total {'decimal(38,0)' if whole else 'double'}")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())  # one row per pair of dimensions
    plain, squares = np.zeros(width, object), np.zeros((width, width), object)
    for i, j, total in found:
        (plain if j < 0 else squares[i])[i if j < 0 else j] = int(total) if whole else total
    return plain, squares


def _covariance(rows: int, plain: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Covariances from differences of variances."""
    width = len(plain)
    spread = lambda i, j: rows * squares[i, j] - (plain[i] + (plain[j] if i != j else 0)) ** 2
    matrix = np.zeros((width, width))
    for i in range(width):
        matrix[i, i] = spread(i, i) / rows ** 2
        for j in range(i + 1, width):
            matrix[i, j] = matrix[j, i] = (spread(i, j) - spread(i, i) - spread(j, j)) / (2 * rows ** 2)
    return matrix


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Whitening of the arrays of whole numbers (up to 2^53) in the first column
    of ``vectors``, which holds no null.  Missing components count as zero,
    repeated rows each time.  None for an empty table."""
    rows, width = vectors.agg(F.count(F.lit(1)), F.max(F.size(vectors.columns[0]))).first()
    if not rows or not width:
        return None
    plain, _ = _totals(vectors, width, np.zeros(width), pairs=False)
    centre = np.array([int((2 * s + rows) // (2 * rows)) for s in plain], float)
    rest, squares = _totals(vectors, width, centre, pairs=True)
    variances, directions = np.linalg.eigh(_covariance(rows, rest, squares))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > max(variances[order[0]] * LEAST_SHARE, 0)]
    return Whitening(rows, centre, rest, directions[:, order] / np.sqrt(variances[order]),
                     variances[order] / variances.sum())


def whitened(vector: Column, fit: Whitening) -> Column:
    """A struct of ``components``, the whitened vector, and ``deviation``, the
    exact squared distance from the mean, times the squared number of rows."""
    kind = pa.struct([("components", pa.list_(pa.float64())), ("deviation", DECIMAL)])
    mean = np.array([float(r / fit.rows) for r in fit.rest])
    farthest = max(map(abs, fit.rest.tolist()))

    def project(vectors: pa.Array) -> pa.Array:
        own = _padded(as_matrix(vectors), len(mean)) - fit.centre
        parts = (own - mean) @ fit.axes
        largest = (fit.rows * int(np.abs(own).max(initial=0)) + farthest) ** 2 * len(mean)
        away = fit.rows * _exact(own, largest) - _exact(fit.rest, largest)
        offsets = pa.array(np.arange(len(own) + 1) * parts.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, parts.ravel()), pa.array([Decimal(int(x)) for x in (away * away).sum(1)], DECIMAL)],
            fields=list(kind))

    return F.arrow_udf(project, "struct<components:array<double>,deviation:decimal(38,0)>")(vector)


def identity_error(components: DataFrame, fit: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors, in
    the first column, and the identity matrix."""
    width = fit.axes.shape[1]
    if not width:
        return 0.0
    found = _covariance(fit.rows, *_totals(components, width, np.zeros(width), pairs=True, whole=False))
    return float(np.abs(found - np.eye(width)).max())


def whiten_embeddings(spark: SparkSession, tables_dir: str, *, components: int = 32) -> DataFrame:
    """Every embedding in steps of 1/64, whitened: one row per vector and
    component.

    Vectors that are null or hold a null, an infinity or no number take no part;
    repeated rows count each time.  Components without variance give no row, so
    an empty table, or one of equal vectors, gives none.  ``deviation`` is null
    where it exceeds 64 bits.
    """
    moved = F.transform(quantized(named("embedding"), 64), lambda x: x + 1_000_000)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", moved.alias("vector")).filter("vector is not null")
    fit = fit_whitening(vectors.select("vector"), components)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], schema)
    parts = vectors.select("vec_id", whitened(F.col("vector"), fit).alias("white"))
    error = identity_error(parts.select("white.components"), fit)
    shares = F.array(*[F.lit(float(x)) for x in fit.explained]).cast("array<double>")
    return (parts.select("vec_id", "white.deviation", F.posexplode("white.components").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("bigint").alias("n"),
                    F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
                    F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error")))
