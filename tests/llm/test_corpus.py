"""The corpus operators against brute force, round trips and odd rows.

All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.llm import (
    chat_format, decontamination, licence_signatures, license_scan, mixing, near_duplicates, repeated_passages, sharding, toxicity,
    url_filters, vector_search)

SCHEMA = "doc_id bigint, text string, source string, shard int, size string, id string, slot int, row string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeiklmnorstué") for _ in range(draw.randint(2, 8))) for _ in range(n))


def docs(spark, texts: dict[int | None, str | None]):
    """Documents with further columns whose names clash with results."""
    rows = [(key, text, "ab"[(key or 0) % 2] if key != 3 else None, 7, "s", "i", 7, "r") for key, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    texts = {k: prose(k, 120) for k in range(4, 30)} | {0: None, 1: "", 2: "x", 3: prose(3, 30_000), None: "no id"}
    table = docs(spark, texts)
    return table.unionByName(table.filter("doc_id in (4, 5)")).cache()


def test_shards_hold_every_row_once(spark, odd):
    rows = sharding.shuffled_shards(odd, 5, bucket_bytes=4000).collect()
    assert len(rows) == odd.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    grown = {r.doc_id: r.shard for r in sharding.shuffled_shards(odd, 6).collect()}
    assert all(grown[r.doc_id] == r.grown_shard in (r.shard, 5) for r in rows)


def test_mix_meets_targets_and_caps(spark):
    table = spark.createDataFrame(
        [(i, "w " * (1 + i % 7), ["a", "b", "c", None][min(3, i % 11)]) for i in range(4000)],
        "doc_id bigint, text string, source string")
    rows = mixing.mixed(table).collect()
    by_source: dict = {}
    for r in rows:
        size, target, taken = by_source.get(r.source, (r.source_size, r.target, 0))
        by_source[r.source] = size, target, taken + r.size * r.copies
    total = sum(size for size, _, _ in by_source.values())
    assert sum(target for _, target, _ in by_source.values()) == pytest.approx(total)
    assert by_source["a"][1] == 3 * by_source["a"][0]
    for size, target, taken in by_source.values():
        assert abs(taken - target) <= 8 and target <= 3 * size
    assert max(r.copies for r in rows) <= 3


def test_url_rules_by_brute_force(spark):
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "a.net", "/en/x"), ("allow", "org", "/fr/")]
    hosts, paths = ["net", "a.net", "b.A.net", "ba.net", "x.org", ""], ["", "/", "/en/", "/en/xy/z", "/fr", "/fr/a"]
    urls = [f"http://{h}{p}{end}" for h in hosts for p in paths for end in ("", "?q=/", "#/en/")] + [None, "", "a.net/", "x://"]
    pages = spark.createDataFrame([(u, "clash") for u in urls + urls[:3]], "url string, host string")
    for row in url_filters.judged_urls(pages, url_filters.rule_table(spark, rules)).collect():
        fits = [(len(h), len(p), v, h + p) for v, h, p in rules
                if ("." + row.host).endswith("." + h) and row.path.startswith(p)]
        assert (row.verdict, row.rule) == (max(fits)[2:] if fits else ("allow", None))


def test_chat_round_trip(spark):
    said = ["", "<|im_end|>\n", "[\\INST] </s>", "a<", "|im_end|>", "é\n\\"]
    table = spark.createDataFrame(
        [(i, [{"role": r, "content": t} for r, t in zip(["user", "assistant", "x\n\\n"] * 2, said[i:] + said[:i])])
         for i in range(6)], "conv_id bigint, messages array<struct<role:string,content:string>>")
    records = table.withColumn("record", F.to_json(F.struct("messages")))
    chats = chat_format.formatted_chats(records).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    for row in chats.withColumn("learned", chat_format.learned_text(F.col("segments"))).collect():
        turns = [(m.role, m.content) for m in row.messages]
        assert [(t.role, t.text) for t in row.turns] == turns
        assert row.learned == "".join(text for role, text in turns if role == "assistant")
    odd = spark.createDataFrame([(None,), ("no json",), ('{"unknown":1}',)], "record string")
    assert all(r.formatted is None for r in chat_format.formatted_chats(odd).collect())


def test_licences():
    rules = license_scan.signature_rules()
    scan = lambda text: license_scan.scan_text(text, rules, frozenset(r.keyword.encode() for r in rules))
    found = scan("Ünder. Released UNDER the MIT-License; cc by nc, gnu GPL v3 license")
    assert {(d["label"], d["start"]) for d in found["detections"] if d["base"]} == {("mit", 2), ("cc-by-nc", 6)}
    assert {d["label"] for d in found["detections"]} == {"mit", "cc-by-nc", "gpl-3"}
    assert scan(None) == scan("") == {"n_words": 0, "detections": []}
    assert len(rules) > 200
    notices = {
        "Mozilla Public License, v. 2.0": "mpl-2", "GNU GENERAL PUBLIC LICENSE Version 3": "gpl-3", "Licensed under GPLv3": "gpl-3",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Eclipse Public License - v 2.0": "epl-2", "the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa", "CC BY-SA 4.0": "cc-by-sa",
        "the license of a driver and the public domain of a lion": None}
    for text, label in notices.items():
        assert {d["label"] for d in scan(f"so {text} it")["detections"]} == ({label} if label else set()), text


def test_licence_signatures_name_a_word_of_theirs():
    for label, keyword, words in licence_signatures.signatures():
        assert keyword in re.split(r"\W+", words), (label, words)


def test_contained_detections_by_brute_force():
    draw = random.Random(8)
    for _ in range(200):
        cover, kept = license_scan.Cover(), []
        for _ in range(30):
            start = draw.randrange(20)
            end = start + draw.randint(1, 8)
            assert cover.holds(start, end) == any(s <= start and end <= e for s, e in kept)
            cover.add(start, end)
            kept.append((start, end))


def test_search_by_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-3, 4, (300, 6))
    vectors[50:90] = vectors[50]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (None, [1])],
                                  "id bigint, vector array<bigint>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in
             vector_search.top_vectors(table.filter("id % 7 = 0"), table, 9).collect()}
    for i in range(0, 300, 7):
        best = sorted((-int(vectors[i] @ v), k) for k, v in enumerate(vectors) if k != i)[:9]
        assert [found[i, n + 1] for n in range(9)] == [(k, -score) for score, k in best]


@pytest.mark.parametrize("spread", [0.5, 8, 100])
def test_cover_tree_levels(spread):
    draw = np.random.default_rng(6)
    points = np.floor(draw.normal(0, 60, (9, 5))[draw.integers(0, 9, 900)] + draw.normal(0, spread, (900, 5)))
    waiting, divided = [vector_search.cover_tree(points)], 0
    assert sorted(waiting[0].rows) == list(range(900))
    while waiting:
        node = waiting.pop()
        assert (node.centre == points[node.rows[0]]).all()
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius
        if node.children:
            half = 2.0 ** (np.ceil(np.log2(node.radius)) - 1)
            centres = [child.centre for child in node.children]
            assert all(np.linalg.norm(a - b) > half for a, b in itertools.combinations(centres, 2))
            assert all(child.radius <= half for child in node.children)
            assert sorted(np.concatenate([child.rows for child in node.children])) == sorted(node.rows)
            waiting, divided = waiting + node.children, divided + 1
    assert divided


def test_dual_tree_search_by_brute_force():
    draw = np.random.default_rng(7)
    points = np.floor(draw.normal(0, 40, (12, 6))[draw.integers(0, 12, 1500)] + draw.normal(0, 4, (1500, 6)))
    points[700:760] = points[700]
    ids = np.arange(1500)
    best = vector_search.Best(ids[::5], np.full(300, vector_search.NONE), 9)
    vector_search.dual_tree_search(points[::5], best, np.concatenate([points, points[:40]]), np.concatenate([ids, ids[:40]]))
    for own, found in zip(ids[::5], best.found):
        scores = points @ points[own]
        assert found.tolist() == [i for i in np.lexsort((ids, -scores)) if i != own][:9]


def test_repeated_vectors_count_once():
    ids = np.array([1] * 12 + list(range(2, 10)))
    points = np.stack([10.0 - ids, np.ones(len(ids))], axis=1)
    best = vector_search.Best(np.array([0]), np.array([vector_search.NONE]), 5)
    vector_search.dual_tree_search(np.array([[10.0, 1.0]]), best, points, ids)
    assert best.found.tolist() == [[1, 2, 3, 4, 5]] and best.scores.tolist() == [[91, 81, 71, 61, 51]]


def test_repeated_passages_by_brute_force(spark, odd):
    shared = prose(99, 60)
    texts = {100 + i: prose(100 + i, 10 * i) + shared[i:] + prose(200 + i, 30) for i in range(12)} | {
        200: "ab" * 300, 201: shared[:201], 202: "x" + shared[1:200]}
    table = docs(spark, texts).unionByName(odd)
    rows = repeated_passages.without_repeats(table).collect()
    data = [(r.text or "").encode() for r in rows]
    seen: dict[bytes, int] = {}
    for text in data:
        for p in range(len(text) - 199):
            seen[text[p:p + 200]] = seen.get(text[p:p + 200], 0) + 1
    for row, text in zip(rows, data):
        gone = set()
        for p in range(len(text) - 199):
            if seen[text[p:p + 200]] > 1:
                gone.update(range(p, p + 200))
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert sum(s.end - s.start for s in row.removed_spans) == len(gone)


def test_near_duplicates(spark, odd):
    base = prose(50, 300).split()
    edited = lambda *places: " ".join("zz" if i in places else word for i, word in enumerate(base))
    texts = {50: edited(), 51: edited(100), 52: edited(10, 200), 53: edited(), 54: " ".join(base[:150]), 55: prose(55, 300)}
    table = docs(spark, texts).unionByName(odd)
    classes = {r.id: r["class"] for r in near_duplicates.duplicate_classes(table).collect()}
    assert [classes[i] for i in range(50, 56)] == [50, 50, 50, 50, 54, 55]
    kept = [r.doc_id for r in near_duplicates.deduplicated(table).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(classes.values())) and None in kept


def test_text_put_in_front_keeps_the_link(spark):
    # Made-up texts: the second and third are 0.81 similar and share only sketches that the first has too.
    words = prose(1019, 1304).split()
    table = docs(spark, {1: " ".join(words[300:]), 2: " ".join(words[250:]), 3: " ".join(words)})
    assert {r.id: r["class"] for r in near_duplicates.duplicate_classes(table).collect()} == {1: 1, 2: 1, 3: 1}


def test_one_common_sketch_is_enough(spark):
    # Made-up texts of 0.8 similarity that share one sketch of 24.
    words = prose(1007, 9).split()
    table = docs(spark, {1: " ".join(words[:8]), 2: " ".join(words)})
    assert {r.id: r["class"] for r in near_duplicates.duplicate_classes(table).collect()} == {1: 1, 2: 1}


def test_groups_are_searched_for_links_between_clusters():
    table = lambda rows, prefix: pa.table({f"{prefix}{name}": column for name, column in zip(("id", "near", "sequence"), zip(*rows))})
    rows = [(1, 1, list(range(100))), (2, 2, list(range(5, 105))), (3, 3, list(range(60, 160))), (4, 1, list(range(100)))]
    assert near_duplicates.block_links(table(rows[1:3], ""), table(rows, "other_"), 0.8) == [(2, 1)]


def test_benchmark_leaks(spark, odd):
    item = prose(70, 40).split()
    paraphrased = " ".join("zz" if i % 9 == 8 else word for i, word in enumerate(item))
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (None, prose(71, 40)), (3, None), (1, " ".join(item))],
                                  "item_id bigint, text string")
    table = docs(spark, {60: f"{prose(60, 90)} {' '.join(item)}. {prose(61, 9)}", 61: f"{prose(62, 500)} {paraphrased}"})
    found = {(r.id, r.item): r.score for r in decontamination.benchmark_leaks(table.unionByName(odd), items).collect()}
    assert set(found) == {(60, 1), (61, 1)} and found[60, 1] == 1 > found[61, 1]
    assert decontamination.without_leaks(table.unionByName(odd), items).count() == odd.count()


def test_edited_copy_of_an_item_beside_a_whole_one(spark):
    # Made-up item: what the edited copy keeps of it is what occurs most often in the documents.
    item = prose(72, 40).split()
    edited = " ".join("zz" if i % 7 == 6 else word for i, word in enumerate(item))
    items = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    table = docs(spark, {60: f"{prose(60, 90)} {' '.join(item)}", 61: f"{prose(62, 90)} {edited}"})
    found = {r.id: r.score for r in decontamination.benchmark_leaks(table, items).collect()}
    assert found == {60: 1, 61: pytest.approx(0.8125)}


def changed(words: list[str], every: int, how: str) -> str:
    """The words with each ``every``-th one replaced, left out or followed by another."""
    last = {"replaced": lambda w: ["zz"], "left out": lambda w: [], "put in": lambda w: [w, "zz"]}[how]
    return " ".join(x for i, w in enumerate(words, 1) for x in (last(w) if i % every == 0 else [w]))


def test_recall_of_edited_items(spark):
    # Made-up items, edited in every way that leaves a score above the limit.
    edits = [(every, how) for every in (3, 4, 5, 7) for how in ("replaced", "left out", "put in")]
    items, texts = {}, {}
    for n, (every, how) in enumerate(edits * 2):
        item = prose(3000 + n, 16 + 6 * (n % 5)).split()
        items[n] = " ".join(item)
        texts[n] = f"{prose(4000 + n, 50)} {changed(item, every, how)} {prose(5000 + n, 50)}"
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = {(r.id, r.item): r.score for r in decontamination.benchmark_leaks(docs(spark, texts), table).collect()}
    for n, text in texts.items():
        codes = {w: k for k, w in enumerate(set(f"{text} {items[n]}".split()))}
        score = decontamination.alignment_scores(*[[np.array([codes[w] for w in x.split()])] for x in (text, items[n])])[0]
        assert score < 0.4 or found.get((n, n)) == pytest.approx(score), (edits * 2)[n]
    assert all(a == b for a, b in found)


def test_a_common_phrase_makes_no_alignments(spark, monkeypatch):
    phrase = "which of the following"
    items = spark.createDataFrame([(n, f"{phrase} {prose(6000 + n, 40)}") for n in range(60)], "item_id bigint, text string")
    table = docs(spark, {n: f"{prose(7000 + n, 40)} {phrase} {prose(8000 + n, 40)}" for n in range(60)})
    compared = spark.sparkContext.accumulator(0)

    def counted(passages, items):
        compared.add(len(passages))
        return np.zeros(len(passages))

    monkeypatch.setattr(decontamination, "alignment_scores", counted)
    assert decontamination.benchmark_leaks(table, items).collect() == [] and compared.value == 0


def test_every_pair_is_aligned_once(spark, monkeypatch):
    item, base = prose(73, 40), prose(74, 200)
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    table = docs(spark, {60: f"{prose(75, 90)} {item}", 61: base, 62: f"{base} changed"})
    passages, copies = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def whole(texts, items):
        passages.add(len(texts))
        return np.ones(len(texts))

    def alike(a, b, least):
        copies.add(1)
        return 1.0

    monkeypatch.setattr(decontamination, "alignment_scores", whole)
    monkeypatch.setattr(near_duplicates, "aligned_similarity", alike)
    assert [r.id for r in decontamination.benchmark_leaks(table, items).collect()] == [60] and passages.value == 1
    assert {r.id: r["class"] for r in near_duplicates.duplicate_classes(table).collect()} == {60: 60, 61: 61, 62: 61}
    assert copies.value == 1


def test_recall_of_near_copies_by_brute_force(spark):
    # Made-up texts with changed words, and lines that repeat; similarity counts every repetition.
    texts, line = {}, prose(9000, 12)
    for n in range(40):
        base = (prose(9100 + n, 60 + 5 * n) + f" {line}" * (n % 4)).split()
        texts[2 * n] = " ".join(base)
        texts[2 * n + 1] = " ".join("zz" if i % max(8, len(base) // (1 + n % 5)) == 7 else w for i, w in enumerate(base))
    texts |= {100: f"{line} " * 3, 101: f"{line} " * 40}
    bags = {k: Counter(zip(*[t.split()[i:] for i in range(5)])) for k, t in texts.items()}
    similar = [(a, b) for a in texts for b in texts if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()]
    classes = {r.id: r["class"] for r in near_duplicates.duplicate_classes(docs(spark, texts)).collect()}
    assert len(similar) > 15 and sum(classes[a] == classes[b] for a, b in similar) >= 0.9 * len(similar)
    assert classes[100] != classes[101]
    linked = {frozenset(pair) for pair in similar}
    assert all(classes[2 * n] != classes[2 * n + 1] for n in range(40) if {2 * n, 2 * n + 1} not in linked)


def test_toxicity_on_held_out_texts(spark, odd):
    draw = random.Random(1)
    text = lambda i, bad: " ".join([*prose(i, 40).split(), *([f"grumf{draw.choice('aeiou')}{draw.choice('lmnrst')}"] * bad),
                                    *prose(i + 9999, 20).split()])
    model = toxicity.train([text(i, i % 2) for i in range(300)], [i % 2 for i in range(300)])
    table = docs(spark, {1000 + i: text(1000 + i, i % 2) for i in range(60)})
    rows = toxicity.scored_toxicity(table.unionByName(odd), model).collect()
    assert all((r.toxicity >= 0.3) == (r.doc_id is not None and r.doc_id >= 1000 and r.doc_id % 2 == 1) for r in rows)
    assert all(r.text[s.start:s.end].startswith("grumf") for r in rows for s in r.toxic_spans)


def test_marginals_by_enumeration():
    draw = np.random.default_rng(2)
    evidence, steps = draw.normal(0, 2, (6, 5)), draw.normal(0, 1, (2, 2))
    lengths = [5, 4, 3, 2, 1, 5]
    real = np.arange(5) < np.array(lengths)[:, None]
    likely, pairs = toxicity.marginals(evidence, real, steps)
    expected = np.zeros((2, 2))
    for row, n in enumerate(lengths):
        tags = list(itertools.product((0, 1), repeat=n))
        weights = np.exp([sum(evidence[row, i] * t for i, t in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:]))
                          for path in tags])
        weights /= weights.sum()
        assert likely[row, :n] == pytest.approx(weights @ np.array(tags))
        for path, weight in zip(tags, weights):
            for a, b in zip(path, path[1:]):
                expected[a, b] += weight
    assert pairs == pytest.approx(expected)


def test_toxicity_is_trained_on_bounded_stretches(spark):
    # "grumf" is made up as the offensive word; it stands throughout the toxic texts.
    text = lambda i: " ".join(w + " grumf" * (i % 2 and k % 9 == 0) for k, w in enumerate(prose(5000 + i, 100).split()))
    table = docs(spark, {i: text(i) for i in range(200)} | {500: None, 501: ""})
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(500, 1), (501, 0), (None, 1), (7, None), (900, 1)],
                                   "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(table, labels, {1: (60, 300), 0: (80, 200)})
    rows = toxicity.scored_toxicity(table, model).collect()
    assert all((r.toxicity >= 0.3) == (r.doc_id < 200 and r.doc_id % 2 == 1) for r in rows)


def test_empty_tables(spark):
    none = docs(spark, {9: "x"}).limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    model = toxicity.train([], [])
    for result in (sharding.shuffled_shards(none), mixing.mixture(none), near_duplicates.deduplicated(none),
                   decontamination.without_leaks(none, items), repeated_passages.without_repeats(none),
                   license_scan.scanned_licences(none), toxicity.scored_toxicity(none, model)):
        assert result.collect() == []
    empty = spark.createDataFrame([], "id bigint, vector array<bigint>")
    assert vector_search.top_vectors(empty, empty, 3).collect() == []
