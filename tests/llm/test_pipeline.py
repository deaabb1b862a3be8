"""The whole corpus pipeline on planted documents.

All texts are made up for the test; "grumf" stands for an offensive word."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus import prose


def written(spark, folder: str, toxic_from: int = 100) -> None:
    texts = {i: prose(20_000 + i, 60) for i in range(200)}
    texts |= {i: " ".join(w + " grumf" * (k % 6 == 0) for k, w in enumerate(texts[i].split())) for i in range(toxic_from, 200)}
    item = prose(30_000, 30)
    base = prose(30_001, 300).split()
    texts |= {300: " ".join(base), 301: " ".join(base), 302: " ".join(["changed", *base[1:]]),
              310: f"{prose(30_002, 80)} {item} {prose(30_003, 80)}", 320: "", 321: None}
    rows = [(key, text, "en", "web") for key, text in texts.items()]
    rows += [(None, f"{prose(30_004, 50)} {item}", "en", "web"), (None, prose(30_005, 50), "en", "web")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= toxic_from)) for i in range(200)], "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_planted_documents_leave_and_clean_ones_stay(spark, scratch):
    written(spark, scratch)
    rows = corpus_pipeline.run(spark, scratch).collect()
    ids = [r.doc_id for r in rows]
    # Texts without words weigh nothing in the mixture, which may leave them out.
    assert sorted(i for i in ids if i is not None and i < 320) == [*range(100), 300]
    assert [r.text for r in rows if r.doc_id is None] == [prose(30_005, 50)]


def test_empty_tables_give_no_rows(spark, scratch):
    written(spark, f"{scratch}/full")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch}/full/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []
