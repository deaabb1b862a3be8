"""The prefix-filtered similarity join finds exactly the pairs a brute-force
comparison finds, on random sets dense in near-duplicates."""

from __future__ import annotations

import random

import pytest

from recordflow.operators.similarity import similar_pairs, similar_set_pairs
from tests.shuffles import shuffled_joins, shuffled_rows


@pytest.mark.parametrize("seed,threshold", [(1, (4, 5)), (2, (4, 5)), (3, (1, 2)), (4, (9, 10)),
                                            (5, (3, 10)), (6, (2, 3)), (7, (3, 4))])
def test_similar_pairs_match_brute_force(spark, seed, threshold):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(12)]
    sets = {}
    base = [rnd.sample(vocab, rnd.randint(1, 8)) for _ in range(15)]
    for i in range(150):
        s = set(rnd.choice(base))
        if rnd.random() < 0.6:
            s ^= {rnd.choice(vocab)}
        sets[f"id{i:03d}"] = sorted(s)
    df = spark.createDataFrame([(k, v) for k, v in sets.items()], "id string, tokens array<string>")
    num, den = threshold
    got = {(r.id_a, r.id_b): r.jaccard for r in similar_pairs(df, num, den).collect()}
    want = {}
    ids = sorted(k for k, v in sets.items() if v)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = set(sets[a]), set(sets[b])
            inter, union = len(x & y), len(x | y)
            if den * inter >= num * union:
                want[(a, b)] = inter / union
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_sets_that_only_share_a_word_are_not_moved_as_pairs(spark):
    # Every set has the same rarest words as many others, and hardly any two are alike.
    rnd = random.Random(8)
    sets = [(f"id{i:04d}", sorted(rnd.sample([f"w{n}" for n in range(30)], 10))) for i in range(1000)]
    distinct = list({tuple(tokens): (key, tokens) for key, tokens in sets}.values())
    with shuffled_joins(spark):
        pairs = similar_set_pairs(spark.createDataFrame(distinct, "rep string, tokens array<string>"))
        moved = shuffled_rows(pairs)
    words = sum(len(tokens) for _, tokens in distinct)
    assert moved < 5 * words
