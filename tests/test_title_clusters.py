"""Clusters of near-duplicate titles.  All titles are made up."""

from __future__ import annotations

from recordflow.plans import titles


def test_only_linked_titles_take_part_in_the_search_for_components(spark, monkeypatch):
    near = ["one two three four five six seven eight nine", "one two three four five six seven eight nine ten"]
    texts = near + ["same title", "Title same"] + [f"alone{n}" for n in range(50)]
    items = spark.createDataFrame([(f"c{n:02}", {"title": (text, None)}) for n, text in enumerate(texts)],
                                  "citation_code string, item map<string, struct<S: string, N: string>>")
    searched = []
    search = titles.connected_components
    monkeypatch.setattr(titles, "connected_components",
                        lambda vertices, edges: searched.append(vertices.distinct().count()) or search(vertices, edges))
    found = {tuple(row) for row in titles.near_duplicate_clusters(items).collect()}
    assert found == {("c00", "c00", 2), ("c01", "c00", 2), ("c02", "c02", 2), ("c03", "c02", 2)}
    assert searched == [1]
