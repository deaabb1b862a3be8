"""Near-duplicate documents by order MinHash and alignment.

A text is the sequence of its five-word shingles.  Every copy of a shingle has
its number and counts as another one, so that all are unique in their text.  A sketch takes the few smallest shingles
under one hash function and keeps them in text order: two texts share it the
likelier, the more shingles they share in the same order.  Documents that share
a sketch are candidates; an alignment of their shingle sequences, banded to the
shift that similar texts can have, decides.

Within a group of candidates everyone is first compared with the member of the
smallest id.  That settles groups of copies with one comparison each.  Members
that it doesn't settle are compared further, so no link between two clusters is
missed.  They are searched in blocks, which gives links and not pairs: those close
to the first member against all others close to it, and those far from it, which
can only be similar to others that are not similar to it, against these, whatever
clusters they are in.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.columns import named, packed, unpacked
from recordflow.llm.text_hashes import BASE, blocks, mixed_bits, window_hashes, words
from recordflow.operators.components import connected_components
from recordflow.session import checkpointed
from recordflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches of a text, and shingles in each.  Long texts of similarity 0.8 share a
#: sketch with probability 0.41, so none of 24 in one of 300,000 cases; texts of
#: four and five shingles with probability 0.2, so none in one of 200.
SKETCHES, SKETCH_SHINGLES = 24, 4
#: Documents of a group, on each side, that are searched in one task.
BLOCK = 4096
#: Bytes of text that are hashed at once; the hashes take forty times as much.
HASHED_BYTES = 1 << 18
SEEDS = mixed_bits(np.arange(1, SKETCHES + 1, dtype=np.uint64) * BASE) | np.uint64(1)


def numbered_shingles(texts: pa.Array):
    """Per text of the batch, the hashes of its shingles in text order; every
    copy of a shingle has a hash of its own."""
    for block in blocks(texts, HASHED_BYTES):
        found, n = words(block), len(block.offsets) - 1
        shingles, owner = window_hashes(found.hash, found.text, n, SHINGLE_WORDS)
        order = np.argsort(mixed_bits(shingles + owner.astype(np.uint64) * BASE), kind="stable")
        same = (shingles[order][1:] == shingles[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        start = np.concatenate([[True], ~same])[:len(order)]
        places = np.arange(len(order))
        copy = np.empty(len(order), np.uint64)
        copy[order] = places - np.maximum.accumulate(np.where(start, places, 0))
        yield from np.split(mixed_bits(shingles + copy * BASE), np.cumsum(np.bincount(owner, minlength=n))[:-1])


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """The sketches of one text: for every hash function, a hash of its
    smallest shingles in text order."""
    size = min(SKETCH_SHINGLES, len(shingles))
    places = np.empty((SKETCHES, size), np.int64)
    for i, seed in enumerate(SEEDS):
        places[i] = np.argpartition(shingles * seed, size - 1)[:size]
    places.sort(axis=1)
    sketch = SEEDS.copy()
    for chosen in places.T:
        sketch = mixed_bits(sketch * BASE + shingles[chosen])
    return sketch.view(np.int64)


SKETCH = pa.struct([("shingles", pa.int64()), ("sketches", pa.list_(pa.int64()))])


def _sketched(text: Column) -> Column:
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([{"shingles": len(s), "sketches": order_sketches(s) if len(s) else []}
                         for s in numbered_shingles(texts)], SKETCH)

    return F.arrow_udf(sketch, "struct<shingles:bigint,sketches:array<bigint>>")(text)


def _sequence(text: Column) -> Column:
    def sequence(texts: pa.Array) -> pa.Array:
        return pa.array([(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in numbered_shingles(texts)],
                        pa.list_(pa.int32()))

    return F.arrow_udf(sequence, "array<int>")(text)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that the best alignment of two sequences matches, as a share
    of all their shingles.  Matches beyond the shift that a similarity of
    ``least`` allows are left out."""
    total = len(a) + len(b)
    if not total:
        return 1.0
    _, i, j = np.intersect1d(a, b, return_indices=True)
    near = np.abs(i - j) <= (1 - least) / (1 + least) * total + 1
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    matched = len(j)
    if matched / (total - matched) >= least and not (np.diff(j) > 0).all():
        # The longest increasing run of partners is the best alignment.
        tails: list[int] = []
        for place in j.tolist():
            at = bisect_left(tails, place)
            tails[at:at + 1] = [place]
        matched = len(tails)
    return matched / (total - matched)


def _similar(a: Column, b: Column, least: float) -> Column:
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        whole = [(np.asarray(x.values), np.asarray(x.offsets)) for x in (left, right)]
        (a, at), (b, bt) = whole
        return pa.array([aligned_similarity(a[at[k]:at[k + 1]], b[bt[k]:bt[k + 1]], least) for k in range(len(left))],
                        pa.float64())

    # The planner repeats a deterministic function for a filter on its result.
    return F.arrow_udf(compare, "double").asNondeterministic()(a, b)


def block_links(some: pa.Table, others: pa.Table, least: float) -> list[tuple[int, int]]:
    """Links from documents to similar ones of other clusters.  Clusters that a
    link joins count as one from then on.  Both tables have (id, near, sequence), the second
    with names that start with ``other_``.

    The shingles of the second table are sorted once; each document of the
    first then counts what it shares with every other in one go."""
    lists = [column.combine_chunks() for column in (some["sequence"], others["other_sequence"])]
    (a, a_ends), (b, b_ends) = [(np.asarray(x.flatten()), np.concatenate([[0], np.cumsum(x.value_lengths())])) for x in lists]
    sizes = np.diff(b_ends)
    order = np.argsort(b, kind="stable")
    codes, owner = b[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    ids, near, own_near = np.asarray(others["other_id"]), np.asarray(others["other_near"]).copy(), np.asarray(some["near"]).copy()
    links = []
    for k, own in enumerate(some["id"].to_pylist()):
        mine = a[a_ends[k]:a_ends[k + 1]]
        first, last = np.searchsorted(codes, mine), np.searchsorted(codes, mine, "right")
        count = last - first
        places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[places], minlength=len(sizes))
        likely = np.flatnonzero((shared >= least * (len(mine) + sizes - shared)) & (near != own_near[k]))
        for other in likely[np.argsort(-shared[likely], kind="stable")].tolist():
            if near[other] != own_near[k] and aligned_similarity(mine, b[b_ends[other]:b_ends[other + 1]], least) >= least:
                links.append((own, int(ids[other])))
                joined = near[other]
                near[near == joined] = own_near[k]
                own_near[own_near == joined] = own_near[k]
    return links


def _searched_groups(members: DataFrame, similarity: float) -> DataFrame:
    """Links between clusters within groups.  ``members`` has (first, id,
    near, loose, sequence), ``first`` naming the group; loose members are
    searched against all."""
    counts = (members.groupBy("first").agg(F.count(F.lit(1)).alias("all"), F.count_if("loose").alias("some"))
              .filter("some > 0"))
    pieces = lambda of: F.ceil(F.col(of) / BLOCK).cast("int")
    part = lambda of: F.pmod(F.xxhash64("id"), pieces(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), pieces(of) - 1))
    sized = members.join(counts, "first")
    some = sized.filter("loose").select("first", "id", "near", "sequence", part("some").alias("left"), every("all").alias("right"))
    others = sized.select(*[F.col(c).alias(f"other_{c}") for c in ("first", "id", "near", "sequence")],
                          part("all").alias("other_right"), every("some").alias("other_left"))

    def search(some: pa.Table, others: pa.Table) -> pa.Table:
        links = block_links(some, others, similarity) if some.num_rows and others.num_rows else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    keys = ["first", "left", "right"]
    return some.groupBy(*keys).cogroup(others.groupBy(*[f"other_{k}" for k in keys])).applyInArrow(search, "a bigint, b bigint")


def duplicate_classes(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """Class of every document: (id, class), the class being the smallest id
    of all documents linked to it by copies and near copies.

    Equal texts are copies, empty ones too.  Null texts are alike to nothing.
    Texts of fewer than five words have one shingle with all of them.  Rows
    that share an id are one document; rows with a null id are left out.
    """
    source = docs.select(named(key).alias("id"), named(text).alias("text")).filter(F.col("id").isNotNull())
    sketched = checkpointed(
        source.select("id", F.coalesce(F.md5("text"), F.concat(F.lit("null "), F.col("id").cast("string"))).alias("digest"),
                      _sketched(F.col("text")).alias("s"))
        .select("id", "digest", "s.shingles", "s.sketches"))
    copies = checkpointed(sketched.groupBy("digest").agg(F.min("id").alias("copy_of")))
    distinct = checkpointed(sketched.join(copies, (F.col("id") == F.col("copy_of")) & (copies["digest"] == sketched["digest"]))
                            .select("id", "shingles", "sketches").dropDuplicates(["id"]))

    members = distinct.select("id", "shingles", F.explode("sketches").alias("sketch"))
    groups = members.groupBy("sketch").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = checkpointed(members.join(groups.drop("n"), "sketch"))
    involved = members.select("id").distinct()
    sequences = checkpointed(
        source.join(involved, "id").dropDuplicates(["id"]).select("id", _sequence(F.col("text")).alias("sequence")))

    # By the triangle inequality, texts similar to one document are this similar to each other.
    close = 1 - 2 * (1 - similarity)

    def of(table: DataFrame, side: str) -> DataFrame:
        return table.select(*[F.col(c).alias(side if c == "id" else f"{side}_{c}") for c in table.columns])

    pairs = members.filter("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"), "shingles").distinct()
    size = F.size("a_sequence")
    to_first = checkpointed(
        pairs.join(of(sequences, "a"), "a")
        .filter(F.least("shingles", size) >= F.greatest("shingles", size) * close).join(of(sequences, "b"), "b")
        .select("a", "b", _similar(F.col("a_sequence"), F.col("b_sequence"), close).alias("similarity"))
        .filter(F.col("similarity") >= close))
    similar = to_first.filter(F.col("similarity") >= similarity).select("a", "b")
    # Members that these links connect need no further search among each other.
    near = checkpointed(connected_components(similar.select(F.col("a").alias("id")), similar.select(
        F.col("a").alias("src"), F.col("b").alias("dst"))).select("id", F.col("component").alias("near")))
    firsts = near.select(F.col("id").alias("first"), F.col("near").alias("first_near"))

    def clustered(table: DataFrame) -> DataFrame:
        """With the cluster of each member."""
        return table.join(near, "id", "left").withColumn("near", F.coalesce("near", "id"))

    to_first = to_first.select(F.col("a").alias("first"), F.col("b").alias("id"), "similarity")
    around = (clustered(to_first).join(firsts, "first", "left")
              .select("first", "id", "near", (F.col("near") != F.coalesce("first_near", "first")).alias("loose")))
    # Far members can be similar to members of the first's cluster that are not similar to the first itself.
    beyond = (clustered(members.filter("id != first")).join(to_first, ["first", "id"], "left")
              .filter(F.col("similarity").isNull() | (F.col("similarity") < similarity))
              .select(F.col("sketch").alias("first"), "id", "near", F.col("similarity").isNull().alias("loose")))
    # A sketch that happens to equal an id only joins two searches into one.
    searched = checkpointed(around.unionByName(beyond))
    links = (similar.unionByName(_searched_groups(searched.join(sequences, "id"), similarity))
             .select(F.col("a").alias("src"), F.col("b").alias("dst")))
    links = checkpointed(links)
    linked = connected_components(links.select(F.col("src").alias("id")), links).select(
        F.col("id").alias("copy_of"), "component")
    return (sketched.select("id", "digest").join(copies, "digest").join(linked, "copy_of", "left")
            .groupBy("id").agg(F.min(F.coalesce("component", "copy_of")).alias("class")))


def deduplicated(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each class; rows with a null id
    stay."""
    classes = duplicate_classes(docs, key=key, text=text).filter("id = class").select("id")
    rows = docs.select(packed(docs), named(key).alias("id"))
    kept = rows.filter(F.col("id").isNotNull()).join(classes, "id").dropDuplicates(["id"])
    return unpacked(kept.select("row").unionByName(rows.filter(F.col("id").isNull()).select("row")), docs.columns)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document and the size of the class."""
    classes = checkpointed(duplicate_classes(read_table(spark, tables_dir, "documents")))
    sizes = classes.groupBy("class").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class").select(
        F.col("id").alias("doc_id"), F.col("class").alias("class_id"), "class_size",
        (F.col("id") == F.col("class")).alias("kept"))
