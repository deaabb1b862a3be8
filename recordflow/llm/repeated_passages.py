"""Removing every passage of 200 bytes or more that a corpus holds twice.

This is the suffix-array method: suffixes in lexical order have their longest
common beginnings with their neighbours.  Spark samples splitters and
range-partitions the suffixes by their first bytes; each bucket is sorted by
several keys (first bytes, then digests of what follows) and compared row by
row; the rows at the boundaries of the buckets are compared once more.

Sorting a suffix for every byte would take many times the corpus.  Instead the
first round sorts about one suffix in 64 bytes.  They are chosen by content (the
smallest hash in reach), so equal passages choose the same ones, and each
suffix stands for a stretch of neighbouring start positions.  A stretch whose
surroundings occur elsewhere as a whole is settled.  If only the suffix itself
does, a match begins or ends nearby: the second round sorts such stretches in
steps of eight positions, the third the single positions of the steps that are
still open.  Stretches whose suffix is unique can't lie in a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from recordflow.llm.columns import named, packed, unpacked
from recordflow.llm.text_hashes import CODES, blocks, running_sums, stretch_hashes
from recordflow.session import checkpointed
from recordflow.sources.tables import read_table

PASSAGE_BYTES = 200
#: Start positions that compete for one suffix; a power of two.
REACH = 128
#: Bytes that two sampled suffixes must share to be looked at.
COMMON_BYTES = PASSAGE_BYTES - REACH + 1
#: Neighbouring start positions in a step.
STEP = 8
PIECE_BYTES = 8 << 20

SUFFIX = pa.struct([("start", pa.int64()), ("count", pa.int32()), ("lead", pa.int32()), ("common", pa.int64()),
                    ("whole", pa.int64()), ("ahead", pa.int32())])
SUFFIXES_TYPE = "array<struct<start:bigint,count:int,lead:int,common:bigint,whole:bigint,ahead:int>>"
STEPS = pa.struct([*list(SUFFIX)[:-1], ("first", pa.int32()), ("left", pa.int64()), ("right", pa.int64())])
STEPS_TYPE = ("array<struct<start:bigint,count:int,lead:int,common:bigint,whole:bigint,"
              "first:int,left:bigint,right:bigint>>")


def _leads(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first four bytes of each suffix, as a number in lexical order."""
    lead = np.zeros(len(starts), np.int64)
    for i in range(4):
        lead = lead << 8 | data[starts + i]
    return (lead - (1 << 31)).astype(np.int32)


def _sampled(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Suffixes for all positions where a passage can start: columns of
    ``SUFFIX``, starts counted from the block's first byte.  ``ahead`` is the
    way from the start to the suffix."""
    room = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= PASSAGE_BYTES)
    room[offsets[long]] += 1
    np.add.at(room, offsets[long + 1] - PASSAGE_BYTES + 1, -1)
    places = np.flatnonzero(np.cumsum(room[:-1]))
    if not len(places):
        return [np.zeros(0, np.int64)] * 6
    sums = running_sums(CODES[data])
    every = np.arange(len(data) - COMMON_BYTES + 1)
    # Hash above, position below: the smallest value names the first smallest hash.
    least = (stretch_hashes(sums, every, every + COMMON_BYTES) & ~np.uint64((1 << 24) - 1)) | every.astype(np.uint64)
    step = 1
    while step < REACH:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    chosen = (least[places] & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], np.diff(chosen) != 0]))
    count = np.diff(np.append(first, len(places)))
    start, suffix = places[first], chosen[first]
    return [start, count, _leads(data, suffix), stretch_hashes(sums, suffix, suffix + COMMON_BYTES).view(np.int64),
            stretch_hashes(sums, start, start + count - 1 + PASSAGE_BYTES).view(np.int64), suffix - start]


def _listed(columns: list[np.ndarray], sizes: np.ndarray, kind: pa.StructType) -> pa.Array:
    arrays = [pa.array(c, f.type, safe=False) for c, f in zip(columns, kind)]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(arrays, fields=list(kind)))


def _sampled_suffixes(text: Column) -> Column:
    def sample(texts: pa.Array) -> pa.Array:
        found = [pa.array([], pa.list_(SUFFIX))]
        for block in blocks(texts):
            n, pieces = len(block.offsets) - 1, []
            # Only a text that is a block of its own is longer than a piece.
            for begin in range(0, max(1, len(block.data)), PIECE_BYTES):
                data = block.data[begin:begin + PIECE_BYTES + PASSAGE_BYTES - 1]
                whole = n > 1 or len(block.data) <= PIECE_BYTES
                columns = _sampled(data if not whole else block.data, np.array([0, len(data)]) if not whole else block.offsets)
                columns[0] = columns[0] + begin
                pieces.append(columns)
                if whole:
                    break
            columns = [np.concatenate(c) for c in zip(*pieces)]
            owner = np.searchsorted(block.offsets, columns[0], "right") - 1
            columns[0] = columns[0] - block.offsets[owner]
            found.append(_listed(columns, np.bincount(owner, minlength=n), SUFFIX))
        return pa.concat_arrays(found)

    return F.arrow_udf(sample, SUFFIXES_TYPE)(text)


def _flank(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The STEP - 1 bytes from each start as one number; bytes outside count
    as zero."""
    value = np.zeros(len(starts), np.int64)
    for i in range(STEP - 1):
        at = starts + i
        value = value << 8 | np.where((at >= 0) & (at < len(data)), data[np.clip(at, 0, len(data) - 1)], 0)
    return value


def _steps(data: np.ndarray, bounds: np.ndarray, suffix: np.ndarray, nth: np.ndarray) -> list[np.ndarray]:
    """The ``nth`` steps before each suffix, as columns of ``STEPS``.

    Steps are counted from the suffix, so equal passages have equal steps.  The
    passages of a step share all but their first and last bytes: ``common`` is
    the digest of what they share, ``left`` and ``right`` are the bytes around
    it.  ``first`` is the first position of the step that has a whole passage;
    ``bounds`` are the first byte and the end of the text."""
    begin, end = bounds
    low = suffix - STEP * (nth + 1) + 1
    first = np.maximum(0, begin - low)
    count = np.minimum(STEP, end - PASSAGE_BYTES - low + 1) - first
    sums = running_sums(CODES[data])
    start = low + first
    whole = stretch_hashes(sums, start, start + count - 1 + PASSAGE_BYTES)
    common = stretch_hashes(sums, low + STEP - 1, low + PASSAGE_BYTES)
    mark = (first * 2 * STEP + count).astype(np.uint64)
    return [start, count, _leads(data, low + STEP - 1), common.view(np.int64), (whole + mark).view(np.int64), first,
            _flank(data, low), _flank(data, low + PASSAGE_BYTES)]


def _open_steps(text: Column, stretches: Column) -> Column:
    """All steps of the stretches of a text."""

    def expand(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        start, count, ahead = (np.asarray(pc.struct_field(stretches.flatten(), name)).astype(np.int64)
                               for name in ("start", "count", "ahead"))
        sizes = np.asarray(stretches.value_lengths())
        ends = np.concatenate([[0], np.cumsum(sizes)])
        found = [pa.array([], pa.list_(STEPS))]
        for block in blocks(texts):
            n = len(block.offsets) - 1
            own = slice(ends[block.first], ends[block.first + n])
            owner = np.repeat(np.arange(n), sizes[block.first:block.first + n])
            suffix = start[own] + ahead[own] + block.offsets[owner]
            nearest, farthest = (ahead[own] - count[own] + 1) // STEP, ahead[own] // STEP
            many = farthest - nearest + 1
            nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - nearest, many)
            owner = np.repeat(owner, many)
            bounds = np.stack([block.offsets[owner], block.offsets[owner + 1]])
            columns = _steps(block.data, bounds, np.repeat(suffix, many), nth)
            columns[0] = columns[0] - block.offsets[owner]
            found.append(_listed(columns, np.bincount(owner, minlength=n), STEPS))
        return pa.concat_arrays(found)

    return F.arrow_udf(expand, STEPS_TYPE)(text, stretches)


def _single_positions(steps: DataFrame) -> DataFrame:
    """The positions of open steps.  The bytes that a passage has beside the
    common ones fit in one number, with the place in the step on top."""
    flank = 8 * (STEP - 1)
    places = []
    for place in range(STEP):
        own_left = F.col("left").bitwiseAND(F.lit((1 << (flank - 8 * place)) - 1).cast("bigint"))
        beside = F.shiftleft(own_left, 8 * place).bitwiseOR(F.shiftright("right", flank - 8 * place))
        places.append(F.struct(F.lit(place).alias("place"),
                               beside.bitwiseOR(F.lit(place << flank).cast("bigint")).alias("whole")))
    return (steps.select("id", "start", "count", "lead", "common", "first", F.explode(F.array(*places)).alias("p"))
            .filter((F.col("p.place") >= F.col("first")) & (F.col("p.place") < F.col("first") + F.col("count")))
            .select("id", (F.col("start") + F.col("p.place") - F.col("first")).alias("start"),
                    F.lit(1).alias("count"), "lead", "common", "p.whole"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each suffix of a sorted bucket with its neighbours.  Passes on
    those that share their beginning with one, and the first and the last."""
    held, first = None, True

    def decided(rows: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
        lead, common, whole = (np.asarray(rows[c]) for c in ("lead", "common", "whole"))
        near = (lead[1:] == lead[:-1]) & (common[1:] == common[:-1])
        same = near & (whole[1:] == whole[:-1])
        either = lambda x: np.concatenate([[False], x]) | np.concatenate([x, [False]])
        seen, settled, edge = either(near), either(same), np.zeros(len(lead), bool)
        edge[-1:] = last
        if before is not None:
            seen[0] |= before[0]
            settled[0] |= before[1]
        edge[0] |= first_row
        keep = np.ones(len(lead), bool)
        keep[-1] = last  # the last row waits for the next batch
        state.update(seen=bool(len(near) and near[-1]), settled=bool(len(same) and same[-1]))
        flagged = rows.append_column("seen", pa.array(seen)).append_column("settled", pa.array(settled))
        flagged = flagged.append_column("edge", pa.array(edge))
        yield from flagged.filter(pa.array(keep & (seen | edge))).to_batches()

    before, state, first_row = None, {}, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        yield from decided(rows, False)
        if rows.num_rows > 1:
            before, first_row = (state["seen"], state["settled"]), False
        held = rows.slice(rows.num_rows - 1)
    if held is not None:
        yield from decided(held, True)


def repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """The suffixes (id, start, count, lead, common, whole, ...) that share
    ``common`` with another one; ``settled`` tells whether ``whole`` too."""
    order = ["lead", "common", "whole", "id", "start"]
    flags = [StructField(c, BooleanType()) for c in ("seen", "settled", "edge")]
    flagged = checkpointed(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_compared, StructType([*suffixes.schema.fields, *flags])))
    others = lambda *keys: F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    boundary = flagged.filter("edge").select(
        *suffixes.columns, (F.col("seen") | others("lead", "common")).alias("seen"),
        (F.col("settled") | others("lead", "common", "whole")).alias("settled"))
    return flagged.filter("not edge").select(*boundary.columns).unionByName(boundary).filter("seen").drop("seen")


def still_open(found: DataFrame) -> DataFrame:
    """The suffixes that aren't settled, and one copy of each settled one that
    may match a part of them."""
    columns = [c for c in found.columns if c != "settled"]
    unsettled = found.filter("not settled")
    settled = (found.filter("settled").groupBy("lead", "common", "whole").agg(F.min(F.struct(*columns)).alias("one"))
               .join(unsettled.select("lead", "common").distinct(), ["lead", "common"], "left_semi").select("one.*"))
    return unsettled.select(*columns).unionByName(settled).distinct()


REMOVAL = pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _without(text: Column, stretches: Column) -> Column:
    """The text's bytes outside all passages that start in the stretches, and
    the spans taken out."""

    def remove(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        rows = []
        for text, stretch in zip(texts, stretches):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            spans: list[dict] = []
            if stretch.is_valid and len(stretch):
                start, count = (np.asarray(pc.struct_field(stretch.values, name)).astype(np.int64) for name in ("start", "count"))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate((start + count - 1 + PASSAGE_BYTES)[order])
                cut = np.flatnonzero(start[1:] > end[:-1])
                spans = [{"start": s, "end": e} for s, e in zip(
                    start[np.append(0, cut + 1)].tolist(), end[np.append(cut, len(end) - 1)].tolist())]
            edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
            rows.append({"kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), "spans": spans})
        return pa.array(rows, REMOVAL)

    return F.arrow_udf(remove, "struct<kept:binary,spans:array<struct<start:bigint,`end`:bigint>>>")(text, stretches)


def without_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out every byte covered by a 200-byte string that also starts
    anywhere else in the corpus, the same text included.

    All copies go, the first too.  Returns the rows with ``kept`` (the bytes
    left; a cut may split a character) and ``removed_spans`` (start and end in
    bytes); columns of these names are replaced.  Null texts count as empty;
    repeated rows are copies of each other; texts under 200 bytes stay whole.
    """
    rows = docs.select(packed(docs), named(text).alias("text"), F.xxhash64(named(key), named(text)).alias("id"))
    sampled = repeated_suffixes(
        rows.select("id", F.explode(_sampled_suffixes(F.col("text"))).alias("s")).select("id", "s.*"))
    stretches = (still_open(sampled).groupBy("id")
                 .agg(F.collect_list(F.struct("start", "count", "ahead")).alias("stretches")))
    steps = repeated_suffixes(
        rows.select("id", "text").join(stretches, "id")
        .select("id", F.explode(_open_steps(F.col("text"), F.col("stretches"))).alias("s")).select("id", "s.*").distinct())
    single = repeated_suffixes(_single_positions(still_open(steps)))
    repeats = reduce(DataFrame.unionByName, [
        found.filter("settled").select("id", "start", "count") for found in (sampled, steps, single)])
    repeats = repeats.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("stretches"))
    cut = rows.join(repeats, "id", "left").withColumn("cut", _without(F.col("text"), F.col("stretches")))
    return unpacked(cut.withColumns({"kept": F.col("cut.kept"), "removed_spans": F.col("cut.spans")}),
                    docs.columns, "kept", "removed_spans")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to repeated passages, with the digest of the
    bytes it keeps."""
    cut = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
