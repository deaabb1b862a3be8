"""Exact set-similarity self-join by prefix filtering.

Two sets with Jaccard similarity at least t = num/den share at least
ceil(t * |x|) elements, so under any fixed order of the elements they share
one of the first |x| - ceil(t * |x|) + 1 elements of each set (the prefix).
Ordering elements by ascending global frequency puts rare words in the
prefixes, so few pairs meet as candidates.  Where they meet, a positional filter
drops those whose remaining elements cannot reach the overlap needed, and a
comparison of short signatures those that differ in too many elements.  So the
pairs that go on to the exact check grow with the similar pairs, and not with the
square of a word's frequency.  Identical sets are collapsed first, so a set
repeated many times is joined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import checkpointed

#: 64-bit numbers in a set's signature.
SIGNATURE_PARTS = 2


def _min_overlap(size: F.Column, num: int, den: int) -> F.Column:
    """ceil(num * size / den) for a non-negative size."""
    return F.floor((size * num + (den - 1)) / den).cast("bigint")


def _overlap_for_pair(size_a: F.Column, size_b: F.Column, num: int, den: int) -> F.Column:
    """The least overlap two sets of these sizes need for Jaccard >= t:
    ceil(t / (1 + t) * (size_a + size_b)), with t = num / den."""
    return F.floor(((size_a + size_b) * num + (num + den - 1)) / (num + den)).cast("bigint")


def _signature(token: str) -> list[F.Column]:
    """Aggregates over a set's elements: each flips one bit, chosen by its hash.
    Signatures of two sets differ in at most as many bits as the sets in elements."""
    bit = F.pmod(F.xxhash64(token), F.lit(64 * SIGNATURE_PARTS))
    flipped = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(bit, F.lit(64)).cast("int"))
    return [F.bit_xor(F.when(F.floor(bit / 64) == part, flipped).otherwise(F.lit(0).cast("bigint"))).alias(f"bits{part}")
            for part in range(SIGNATURE_PARTS)]


def identical_groups(sets: DataFrame) -> DataFrame:
    """(id, rep, tokens): ``rep`` is the smallest id among the sets equal to
    this one."""
    keyed = sets.select("id", F.array_sort(F.array_distinct("tokens")).alias("tokens"))
    reps = keyed.groupBy("tokens").agg(F.min("id").alias("rep"))
    return keyed.join(reps, "tokens").select("id", "rep", "tokens")


def similar_set_pairs(reps: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs of distinct sets (rep_a < rep_b) with Jaccard >= num/den.

    ``reps`` has (rep, tokens) with distinct, non-empty token sets.
    Returns (rep_a, rep_b, inter, union)."""
    reps = checkpointed(reps)
    exploded = reps.select("rep", F.size("tokens").alias("s"), F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("f"))
    ordered = (exploded.join(freq, "token")
               .groupBy("rep", "s")
               .agg(F.array_sort(F.collect_list(F.struct("f", "token"))).alias("ordered"), *_signature("token")))
    bits = [f"bits{part}" for part in range(SIGNATURE_PARTS)]
    prefix_len = F.col("s") - _min_overlap(F.col("s"), num, den) + 1
    prefixes = ordered.select("rep", "s", *bits, F.posexplode(F.slice("ordered", 1, prefix_len)).alias("i", "p"))
    prefixes = prefixes.select("rep", "s", *bits, (F.col("i") + 1).alias("pos"), F.col("p.token").alias("token"))
    a = prefixes.select(F.col("rep").alias("rep_a"), F.col("s").alias("s_a"), F.col("pos").alias("pos_a"), "token",
                        *[F.col(part).alias(f"{part}_a") for part in bits])
    b = prefixes.select(F.col("rep").alias("rep_b"), F.col("s").alias("s_b"), F.col("pos").alias("pos_b"), "token",
                        *[F.col(part).alias(f"{part}_b") for part in bits])
    # Positional filter: from a shared token at positions pos_a and pos_b
    # the overlap can reach at most 1 + the fewer tokens left after it; a
    # true pair passes at its first shared token, which lies in both
    # prefixes, so dropping the other rows loses no pair.
    reachable = F.least(F.col("s_a") - F.col("pos_a"), F.col("s_b") - F.col("pos_b")) + 1
    needed = _overlap_for_pair(F.col("s_a"), F.col("s_b"), num, den)
    differing = sum(F.bit_count(F.col(f"{part}_a").bitwiseXOR(F.col(f"{part}_b"))) for part in bits)
    candidates = (a.join(b, "token")
                  .filter((F.col("rep_a") < F.col("rep_b"))
                          & (F.col("s_b") >= _min_overlap(F.col("s_a"), num, den))
                          & (F.col("s_a") >= _min_overlap(F.col("s_b"), num, den))
                          & (reachable >= needed)
                          & (differing <= F.col("s_a") + F.col("s_b") - 2 * needed))
                  .select("rep_a", "rep_b").distinct())
    tok = reps.select("rep", "tokens")
    with_sets = (candidates
                 .join(tok.select(F.col("rep").alias("rep_a"), F.col("tokens").alias("ta")), "rep_a")
                 .join(tok.select(F.col("rep").alias("rep_b"), F.col("tokens").alias("tb")), "rep_b"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size("ta") + F.size("tb") - inter
    scored = with_sets.select("rep_a", "rep_b", inter.alias("inter"), union.alias("union"))
    return scored.filter(F.col("inter") * den >= F.col("union") * num)


def similar_pairs(sets: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """All pairs of ids (id_a < id_b) whose non-empty token sets have
    Jaccard similarity >= num/den, with the exact similarity."""
    groups = checkpointed(identical_groups(sets.filter(F.size("tokens") > 0)))
    reps = groups.filter(F.col("id") == F.col("rep")).select("rep", "tokens")
    members = groups.select("id", "rep")
    same = (members.alias("x").join(members.alias("y"), "rep")
            .filter(F.col("x.id") < F.col("y.id"))
            .select(F.col("x.id").alias("id_a"), F.col("y.id").alias("id_b"), F.lit(1.0).alias("jaccard")))
    rep_pairs = similar_set_pairs(reps, num, den)
    across = (rep_pairs
              .join(members.select(F.col("rep").alias("rep_a"), F.col("id").alias("x")), "rep_a")
              .join(members.select(F.col("rep").alias("rep_b"), F.col("id").alias("y")), "rep_b")
              .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                      (F.col("inter") / F.col("union")).alias("jaccard")))
    return same.unionByName(across)
