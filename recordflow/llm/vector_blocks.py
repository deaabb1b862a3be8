"""Search of vectors against vectors in blocks of bounded size.

Vectors lie in a few cells.  A query visits some of them and meets all their
vectors, but never all in one task: the vectors of a cell are dealt into blocks
by their ids, and so are its visitors.  However many rows a cell gets, even if
they are all alike, a block stays about as large as any other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Data vectors and queries, on average, that meet in one task.
DATA_BLOCK, QUERY_BLOCK = 8192, 2048


def cell_sizes(table: DataFrame, cells: int) -> np.ndarray:
    """Rows in each of the ``cells`` cells."""
    sizes = np.zeros(cells, np.int64)
    for cell, count in table.groupBy("cell").count().collect():  # at most one row per cell
        sizes[cell] = count
    return sizes


def searched(visits: DataFrame, data: DataFrame, cells: int, search: Callable[[pa.Table, pa.Table], pa.Table],
             schema: str) -> DataFrame:
    """What ``search(queries, vectors)`` returns for all blocks that meet.

    Both tables have the columns ``id`` and ``cell``, from 0 to ``cells`` - 1.
    Every visitor of a cell meets each of its vectors once; cells without
    vectors give nothing.  Either side of a block may be empty.
    """
    pieces = lambda sizes, most: F.array(*[F.lit(int(-(-n // most))) for n in sizes])
    blocks, groups = pieces(cell_sizes(data, cells), DATA_BLOCK), pieces(cell_sizes(visits, cells), QUERY_BLOCK)
    of = lambda counts: F.get(counts, F.col("cell"))
    part = lambda counts: F.pmod(F.xxhash64("id"), of(counts)).cast("int")
    every = lambda counts: F.explode(F.when(of(counts) > 0, F.sequence(F.lit(0), of(counts) - 1)))
    keys = ["cell", "data_block", "query_block"]
    asked = visits.withColumn("query_block", part(groups)).withColumn("data_block", every(blocks))
    given = data.withColumn("data_block", part(blocks)).withColumn("query_block", every(groups))
    return asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(search, schema)
