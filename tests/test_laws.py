"""Laws of the load, export, compaction, merge and sketch jobs."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.plans import items as item_jobs, words
from recordflow.plans.reference_sql import reference_sql
from tests.compare import duck, norm
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def item_content(item):
    return tuple(sorted((k, norm(v)) for k, v in item.items() if k != "citationCode"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_export_round_trip(spark, folder):
    tables = f"{data_root()}/{folder}"
    rows = spark.read.parquet(f"{tables}/citation_items.parquet").collect()
    lines = [r.line for r in item_jobs.citation_items_json_export(spark, tables).collect()]
    assert len(lines) == len(rows)
    parsed = Counter()
    for line in lines:
        doc = json.loads(line)
        assert list(doc) == ["Item"]
        parsed[tuple(sorted((k, (v.get("S"), v.get("N"))) for k, v in doc["Item"].items()))] += 1
    want = Counter(tuple(sorted((k, (v.S, v.N) if v is not None else (None, None)) for k, v in r.item.items()))
                   for r in rows)
    assert parsed == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_is_idempotent(spark, folder, scratch):
    tables = f"{data_root()}/{folder}"
    once = item_jobs.citation_items_dedup(spark, tables)
    twice = item_jobs.dedup_items(once)
    assert sorted(r.citation_code for r in once.collect()) == sorted(r.citation_code for r in twice.collect())
    groups = item_jobs.duplicate_citation_items(spark, tables).collect()
    removed = sum(g.n_items - 1 for g in groups)
    assert once.count() == spark.read.parquet(f"{tables}/citation_items.parquet").count() - removed


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_word_count_by_year_agrees_with_yearly_count(spark, folder):
    tables = f"{data_root()}/{folder}"
    items = spark.read.parquet(f"{tables}/citation_items.parquet")
    by_year = {(r.word, r.n) for r in words.title_word_counts_by_year(items).filter("year = '2020'").collect()}
    yearly = {(r.word, r.n) for r in words.title_word_counts(items, 2020).collect()}
    assert by_year == yearly
    assert sum(n for _, n in yearly) == words.year_title_words(items, 2020).filter("_of_year").select(
        F.explode("words")).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    tables = f"{data_root()}/{folder}"
    con = duck(tables)
    sql = reference_sql()["title_word_count_by_year"]
    exact = Counter()
    for year, _, _ in con.execute(sql).fetchall():
        exact[year] += 1
    got = {r.year: r.approx_distinct for r in words.approx_distinct_title_words_by_year(spark, tables).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_trial_balance_sums_to_zero(spark, folder):
    from recordflow.plans import ledger

    tables = f"{data_root()}/{folder}"
    total = ledger.ledger_trial_balance(spark, tables).agg(F.sum("balance")).first()[0]
    assert int(total) == 0
