"""Finding benchmark items inside training documents.

Two words followed by two more are a seed, either right away or after one word
that is left out.  So a copy keeps seeds of its item where words were changed, put
in or taken out, even every third one.  Documents are searched for them through a
bit map of fixed size, so one pass over the corpus keeps only the passages around
possible seeds; an equi-join then finds the items they belong to.  A passage is
compared with an item if they share a twentieth of the item's seeds.  A single
phrase is less than that, so one that stands in many items and documents doesn't
bring them all together; any copy above the limit has more.
Smith-Waterman alignment scores each passage against the item, so edited and
paraphrased copies count by how much of the item they still hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.columns import named, packed, unpacked
from recordflow.llm.text_hashes import BASE, blocks, mixed_bits, words
from recordflow.session import checkpointed
from recordflow.sources.tables import read_table

SEED_WORDS = 4
#: Share of an item's seeds that a passage must hold to be compared with it.
LEAST_SEEDS = 0.05
#: Share of an item's best alignment score from which a document counts as a leak.
LEAK = 0.4
MATCH, MISMATCH, GAP = 2, -1, -1
MAP_BITS = 23
#: Cells of the alignment table that are held at once.
CELLS = 1 << 21
#: Bytes of text that are hashed at once; the hashes take forty times as much.
HASHED_BYTES = 1 << 18

PASSAGE = pa.struct([("start", pa.int64()), ("seeds", pa.list_(pa.int64())), ("words", pa.list_(pa.int32()))])
PASSAGES_TYPE = "array<struct<start:bigint,seeds:array<bigint>,words:array<int>>>"


def _text_seeds(texts: pa.Array):
    """Per text, its word codes, and the hashes and places of its seeds in text
    order."""
    for block in blocks(texts, HASHED_BYTES):
        found, n = words(block), len(block.offsets) - 1
        codes = (found.hash >> np.uint64(32)).astype(np.uint32).view(np.int32)
        for own, hashes in zip(*(np.split(x, np.cumsum(np.bincount(found.text, minlength=n))[:-1]) for x in (codes, found.hash))):
            pairs = mixed_bits(hashes[:-1] * BASE + hashes[1:])
            # The same four words make the same seed, with or without a word between.
            seeds = [mixed_bits(pairs[:-step] * BASE + pairs[step:]) for step in (2, 3)]
            places = np.concatenate([np.arange(len(x)) for x in seeds])
            order = np.argsort(places, kind="stable")
            yield own, np.concatenate(seeds)[order].view(np.int64), places[order]


def _passages(text: Column, bits: bytes | None = None, around: int = 0) -> Column:
    """The passages of a text that hold seeds set in the bit map, with
    ``around`` words on both sides; without a map, the text as one passage."""

    def find(texts: pa.Array) -> pa.Array:
        known = None if bits is None else np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        rows = []
        for codes, seeds, places in _text_seeds(texts):
            if known is None:
                groups = [np.arange(len(seeds))] if len(seeds) else []
            else:
                hits = np.flatnonzero(known[seeds & ((1 << MAP_BITS) - 1)])
                groups = np.split(hits, np.flatnonzero(np.diff(places[hits]) > 2 * around) + 1) if len(hits) else []
            row = []
            for group in groups:
                start = max(0, int(places[group[0]]) - around)
                # A copy, as a view would keep the words of all texts around it.
                row.append({"start": start, "words": codes[start:int(places[group[-1]]) + SEED_WORDS + 1 + around].copy(),
                            "seeds": np.unique(seeds[group])})
            rows.append(row)
        return pa.array(rows, pa.list_(PASSAGE))

    return F.arrow_udf(find, PASSAGES_TYPE)(text)


def _seed_map(seeds: DataFrame) -> bytes:
    """Bit map of the low bits of all seeds, built in pieces of 4 KB; its size
    does not depend on the number of seeds."""
    bit = F.col("seed").bitwiseAND((1 << MAP_BITS) - 1)
    piece_bits = 8 * 4096
    pieces = (seeds.groupBy(F.floor(bit / piece_bits).alias("piece"))
              .agg(F.bitmap_construct_agg(bit % piece_bits).alias("bits")).collect())
    whole = bytearray((1 << MAP_BITS) // 8)
    for row in pieces:
        whole[row.piece * 4096:row.piece * 4096 + len(row.bits)] = row.bits
    return bytes(whole)


def alignment_scores(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each passage with its item, as a share of the
    score of a whole copy.  All pairs advance together, one item word a step."""
    width, height = max(map(len, passages)), max(map(len, items))
    text = np.zeros((len(passages), width), np.int64)
    item = np.zeros((len(items), height), np.int64)
    for k, (p, i) in enumerate(zip(passages, items)):
        # Padding matches nothing: codes are 32 bits wide.
        text[k, :len(p)], text[k, len(p):] = p, 1 << 40
        item[k, :len(i)], item[k, len(i):] = i, 1 << 41
    above = np.zeros((len(passages), width + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    slope = np.arange(width + 1, dtype=np.int32) * -GAP
    for word in item.T:
        row = np.maximum(above + GAP, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(text == word[:, None], MATCH, MISMATCH))
        # Gaps along the row: the best earlier cell, less the way from it.
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        np.maximum(best, above.max(1), out=best)
    return best / (MATCH * np.array([len(i) for i in items]))


def _aligned(passage: Column, item: Column) -> Column:
    def align(left: pa.Array, right: pa.Array) -> pa.Array:
        cut = lambda lists: np.split(np.asarray(lists.flatten()), np.cumsum(np.asarray(lists.value_lengths()))[:-1])
        passages, items = cut(left), cut(right)
        order = sorted(range(len(passages)), key=lambda k: len(passages[k]))
        scores = np.zeros(len(passages))
        while order:
            # The longest of these decides how many fit.
            count = max(1, min(len(order), CELLS // max(1, len(passages[order[-1]]))))
            chosen, order = order[-count:], order[:-count]
            scores[chosen] = alignment_scores([passages[k] for k in chosen], [items[k] for k in chosen])
        return pa.array(scores, pa.float64())

    # The planner repeats a deterministic function for a filter on its result.
    return F.arrow_udf(align, "double").asNondeterministic()(passage, item)


def benchmark_leaks(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text",
                    item_key: str = "item_id", item_text: str = "text", least: float = LEAK) -> DataFrame:
    """Documents that hold an item or an edited copy of it.

    Returns (id, item, score, start): the score is the share of the item that
    the best alignment recovers, at least ``least``; start is the first word of
    the passage searched.  Rows with a null id, and null or empty texts, have no
    leaks; items with a null id or fewer than four words are ignored; repeated
    rows are one document or item.
    """
    test = checkpointed(
        items.select(named(item_key).alias("item"), F.explode(_passages(named(item_text))).alias("p"))
        .select("item", "p.seeds", F.col("p.words").alias("item_words"))
        .filter(F.col("item").isNotNull()).distinct())
    seeds = test.select("item", (F.size("seeds") * LEAST_SEEDS).alias("least"), F.explode("seeds").alias("seed"))
    around = test.agg(F.max(F.size("item_words"))).first()[0] or 0
    passages = checkpointed(
        docs.select(named(key).alias("id"), named(text).alias("text")).filter(F.col("id").isNotNull())
        .select("id", F.explode(_passages(F.col("text"), _seed_map(seeds), around)).alias("p")).select("id", "p.*"))
    hits = passages.select("id", "start", F.explode("seeds").alias("seed"))
    pairs = (hits.join(seeds, "seed").groupBy("id", "start", "item").agg(F.count_distinct("seed").alias("n"), F.max("least").alias("least"))
             .filter(F.col("n") >= F.col("least")).select("id", "start", "item"))
    scored = (pairs.join(passages.select("id", "start", "words").dropDuplicates(["id", "start"]), ["id", "start"])
              .join(test.select("item", "item_words"), "item")
              .select("id", "item", "start", _aligned(F.col("words"), F.col("item_words")).alias("score")))
    return (scored.filter(F.col("score") >= least).groupBy("id", "item")
            .agg(F.max(F.struct("score", (-F.col("start")).alias("before"))).alias("best"))
            .select("id", "item", "best.score", (-F.col("best.before")).alias("start")))


def without_leaks(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of documents that hold no benchmark item.

    Rows with a null id are judged by their text; null and empty texts stay.
    """
    row_key = F.coalesce(named(key).cast("string"), F.md5(named(text)))
    leaks = benchmark_leaks(docs.select(row_key.alias("id"), named(text).alias("text")), items, key="id").select("id").distinct()
    rows = docs.select(packed(docs), row_key.alias("id"))
    return unpacked(rows.join(leaks, "id", "left_anti"), docs.columns)


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much
    of it the document holds."""
    found = benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "score", "start")
