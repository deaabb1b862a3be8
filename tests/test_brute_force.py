"""Jobs without reference SQL, checked against plain-Python versions on the
small tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from recordflow.functions.text import author_names
from recordflow.plans import items as item_jobs
from recordflow.plans import ledger, titles
from recordflow.sources.csv_records import EXPORT_COLUMNS, parse_exports
from tests.brute import normalized_words, parse_csv_file, union_find_components
from tests.compare import duck
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_coauthor_components(spark, folder):
    tables = f"{data_root()}/{folder}"
    items = spark.read.parquet(f"{tables}/citation_items.parquet")
    lists = [r.a for r in items.select(F.array_distinct(author_names(F.col("item")["authors"]["S"])).alias("a"))
             .collect() if r.a]
    vertices = {a for lst in lists for a in lst}
    edges = [(lst[0], x) for lst in lists for x in lst[1:]]
    want = union_find_components(vertices, edges)
    got = {r.author: (r.component, r.size) for r in item_jobs.coauthor_components(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_account_components(spark, folder):
    tables = f"{data_root()}/{folder}"
    con = duck(tables)
    pairs = con.execute(r"""
        SELECT DISTINCT regexp_replace(substr(line, 38, 30), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                        regexp_replace(substr(line, 69, 30), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        FROM ledger_file_lines WHERE NOT starts_with(line, 'FHA000000') AND length(line) > 130""").fetchall()
    vertices = {a for p in pairs for a in p if a != ""}
    edges = [(a, b) for a, b in pairs if a != "" and b != "" and a != b]
    want = union_find_components(vertices, edges)
    got = {r.account: (r.component, r.size) for r in ledger.ledger_account_components(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_title_clusters(spark, folder):
    tables = f"{data_root()}/{folder}"
    items = spark.read.parquet(f"{tables}/citation_items.parquet")
    sets = {r.citation_code: frozenset(normalized_words(r.t))
            for r in items.select("citation_code", F.col("item")["title"]["S"].alias("t")).collect()}
    sets = {k: v for k, v in sets.items() if v}
    codes = sorted(sets)
    edges = [(a, b) for i, a in enumerate(codes) for b in codes[i + 1:]
             if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    comps = union_find_components(codes, edges)
    want = {k: v for k, v in comps.items() if v[1] >= 2}
    got = {r.citation_code: (r.cluster, r.size) for r in titles.duplicate_title_clusters(spark, tables).collect()}
    assert got == want


def expected_exports(spark, tables):
    lines = spark.read.parquet(f"{tables}/citation_export_lines.parquet").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, []).append((r.line_no, r.text))
    accepted, bad = set(), set()
    for name, fl in files.items():
        records = parse_csv_file(fl)
        header = records[0][1] if records and records[0][0] == 1 else []
        for first, cells, malformed in records:
            if first == 1:
                continue
            if malformed or len(cells) != len(header):
                bad.add((name, first))
                continue
            row = []
            for _, h in EXPORT_COLUMNS:
                v = cells[header.index(h)] if h in header else None
                row.append(v if v != "" else None)
            accepted.add((name, first, *row))
    return accepted, bad


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("block_rows", [4, 1 << 16])
def test_csv_ingest_matches_character_reading(spark, folder, block_rows):
    tables = f"{data_root()}/{folder}"
    want_ok, want_bad = expected_exports(spark, tables)
    accepted, quarantined = parse_exports(spark.read.parquet(f"{tables}/citation_export_lines.parquet"), block_rows)
    got_ok = {tuple(r) for r in accepted.collect()}
    got_bad = {(r.file_name, r.line_no) for r in quarantined.collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_csv_ingest_of_awkward_file(spark):
    # Made-up export lines for the test: quoted newlines, doubled quotes,
    # backslash-escaped quotes, short and long rows, CRLF endings and a BOM.
    text = [
        "﻿Accession No,Title,Authors,Abstract,Published Year,Journal,Study,Tags\r",
        'CR1,"Multi\r',
        'line, title",A,"He said ""hi""",2020,J,S,T\r',
        'CR2,"Bad \\"quote\\"",A,B,2020,J,S,T\r',
        "CR3,short\r",
        "CR4,T,A,B,2020,J,S,T,extra\r",
        "\r",
        'CR5,"",,"",2021,J,,T\r',
        'CR6,"open quote,A,B,2020,J,S,T\r',
        "CR7,T,A,B,2020,J,S,T\r",
    ]
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)],
                                  "file_name string, line_no bigint, text string")
    for block_rows in (2, 3, 1 << 16):
        accepted, quarantined = parse_exports(lines, block_rows)
        ok = {r.line_no: r for r in accepted.collect()}
        assert sorted(ok) == [2, 8]
        assert ok[2].title == "Multi\nline, title" and ok[2].abstract == 'He said "hi"'
        assert ok[8].title is None and ok[8].authors is None and ok[8].study is None and ok[8].tags == "T"
        assert ok[8].language is None
        bad = {r.line_no: r for r in quarantined.collect()}
        assert sorted(bad) == [4, 5, 6, 9]
        assert bad[4].reason == "text after closing quote"
        assert bad[9].reason == "unclosed quote" and bad[9].text.startswith("CR6,")
    headless = lines.filter("line_no > 1")
    accepted, quarantined = parse_exports(headless)
    assert accepted.count() == 0
    assert {r.reason for r in quarantined.collect()} == {"file has no header line"}


def test_sample_audit(spark):
    tables = f"{data_root()}/sf0.01"
    lines = spark.read.parquet(f"{tables}/ledger_file_lines.parquet")
    entries = ledger.good_entries(lines)
    sizes = {r.debitAccount: r.n for r in entries.groupBy("debitAccount").agg(F.count("*").alias("n")).collect()}
    first = ledger.sample_audit(lines, 0.01, seed=7)
    rows = first.collect()
    keys = [(r.file_name, r.arrived_at, r.line_no) for r in rows]
    assert len(keys) == len(set(keys))
    per_account = {}
    for r in rows:
        per_account[r.debitAccount] = per_account.get(r.debitAccount, 0) + 1
    assert per_account == {a: math.ceil(n / 100) for a, n in sizes.items()}
    all_keys = {(r.file_name, r.arrived_at, r.line_no) for r in entries.collect()}
    assert set(keys) <= all_keys
    again = {(r.file_name, r.arrived_at, r.line_no) for r in ledger.sample_audit(lines, 0.01, seed=7).collect()}
    assert again == set(keys)
    other = {(r.file_name, r.arrived_at, r.line_no) for r in ledger.sample_audit(lines, 0.01, seed=8).collect()}
    assert other != set(keys)
    half = ledger.sample_audit(lines, 0.5, seed=7).groupBy("debitAccount").count().collect()
    assert {r.debitAccount: r["count"] for r in half} == {a: math.ceil(n / 2) for a, n in sizes.items()}


def test_sample_audit_small_rate(spark):
    tables = f"{data_root()}/sf0.01"
    lines = spark.read.parquet(f"{tables}/ledger_file_lines.parquet")
    sizes = {r.debitAccount: r.n for r in ledger.good_entries(lines).groupBy("debitAccount")
             .agg(F.count("*").alias("n")).collect()}
    got = ledger.sample_audit(lines, 0.00001, seed=3).groupBy("debitAccount").count().collect()
    assert {r.debitAccount: r["count"] for r in got} == {a: 1 for a in sizes}
