"""Edge cases of word splitting, year parsing, field stripping, the ledger
summary and the citation load, on small rows built here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordflow.functions.fixed_width import java_trim
from recordflow.functions.items import ITEM_TABLE_SCHEMA
from recordflow.functions.numbers import canonical_int32
from recordflow.functions.text import normalized_words, space_tokens
from recordflow.plans import items, ledger
from recordflow.plans.words import title_word_count_job, title_word_counts
from recordflow.sources.tables import read_items
from tests.edge_rows import ledger_line


@pytest.mark.parametrize("text,words", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a a,", ["A", "a", "a,"]),
    ("x\n y", ["x\n", "y"]),
])
def test_space_tokens(spark, text, words):
    row = spark.createDataFrame([(text,)], "t string").select(space_tokens("t").alias("w")).first()
    assert row.w == words


def test_space_tokens_of_null_is_null(spark):
    row = spark.createDataFrame([(None,)], "t string").select(space_tokens("t").alias("w")).first()
    assert row.w is None


@pytest.mark.parametrize("text,value", [
    ("+2020", "2020"), ("02020", "2020"), ("-0", "0"), ("2147483647", "2147483647"),
    ("-2147483648", "-2147483648"), ("2147483648", None), (" 2020", None), ("2020\n", None),
    ("2020.0", None), ("", None), ("2O20", None), ("２０２０", None), (None, None),
])
def test_int32_parsing(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(canonical_int32("t").alias("v")).first()
    assert row.v == value


@pytest.mark.parametrize("text,value", [
    ("\t a \u0000", "a"), (" a", " a"), ("   ", ""), ("a b", "a b"),
])
def test_java_trim(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(java_trim("t").alias("v")).first()
    assert row.v == value


@pytest.mark.parametrize("text,words", [
    ("Hello,  World!", ["hello", "world"]),
    ("\u00a0Flu-B\ttrial\n(phase 2)", ["flu-b", "trial", "phase", "2"]),
    ("--- ...", []),
    ("Évaluation  d'ÉTÉ", ["évaluation", "d'été"]),
])
def test_normalized_words(spark, text, words):
    row = spark.createDataFrame([(text,)], "t string").select(normalized_words("t").alias("w")).first()
    assert row.w == words


# Made-up ledger lines for the test.
LEDGER_CASES = [
    ("FHA000000", "21611017", "11100001", "HEADER", 131),
    ("DTL", "21611017", "11100001", "00000000001000", 131),
    ("DTL", "21611017", "11100001", "-250", 131),
    ("DTL", "\t21611017", "11100002", "+40", 200),
    ("FHA000000", "21611017", "11100001", "999", 131),
    ("DTL", "21611017", "", "7", 131),
    ("DTL", "021611017", "11100001", "500", 131),
    ("DTL", "21611017", "11100001", "900", 130),
    ("", "", "", "", 0),
]


def ledger_frame(spark, cases):
    import datetime as dt

    rows = [("LEDGER_E0001_20240101_00000001.DAT", dt.datetime(2024, 1, 2), i + 1, ledger_line(*c))
            for i, c in enumerate(cases)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line_no bigint, line string")


def test_ledger_summary_of_fixed_lines(spark):
    lines = ledger_frame(spark, LEDGER_CASES)
    got = {(r.debitAccount, r.creditAccount, int(r.total_value))
           for r in ledger.account_summary(lines, "LEDGER_E0001_20240101_00000001.DAT").collect()}
    assert got == {("21611017", "11100001", 750), ("21611017", "11100002", 40), ("21611017", "", 7)}


def test_ledger_summary_fails_on_malformed_amount_of_any_account(spark):
    lines = ledger_frame(spark, LEDGER_CASES + [("DTL", "99999999", "11100001", "12.50", 131)])
    with pytest.raises(Exception, match="malformed amount"):
        ledger.account_summary(lines, "LEDGER_E0001_20240101_00000001.DAT").collect()


def test_ledger_summary_ignores_other_files(spark):
    lines = ledger_frame(spark, LEDGER_CASES + [("DTL", "99999999", "11100001", "12.50", 131)])
    other = lines.withColumn("file_name", F.lit("LEDGER_E0001_20240102_00000002.DAT"))
    clean = ledger_frame(spark, LEDGER_CASES)
    assert ledger.account_summary(other.unionByName(clean), "LEDGER_E0001_20240101_00000001.DAT").count() == 3


def test_account_summary_all_files_sets_malformed_aside(spark):
    lines = ledger_frame(spark, LEDGER_CASES + [("DTL", "21611017", "11100001", "ERR", 131)])
    rows = ledger.account_summary_all_files(lines).collect()
    assert {(r.creditAccount, int(r.total_value), r.n_entries) for r in rows} == {
        ("11100001", 750, 2), ("11100002", 40, 1), ("", 7, 1)}
    bad = ledger.amount_quarantine(lines).collect()
    assert [(r.line_no, r.amount_text) for r in bad] == [(10, "ERR")]


# A made-up citation export for the test; spaces in it matter.
CITATIONS_CSV = '''Title,Authors,Abstract,Published Year,Journal,Study,Tags,Extra
Viral spread model,"Ash, A.",Text,2020,J1,S1,t1,x
viral  spread ,,,+2020,J1,,,x
,Birch,,2020,J2,,,x
"",Cedar,,2020,J2,,,x
Old study,,,2019,,,,x
Padded year,,, 2020,,,,x
Float year,,,2020.0,,,,x
"Model, revised",,,02020,,,,x
Short row
"   ",,,2020,,,,x
'''


def item_frame(spark):
    def s(v):
        return {"S": v, "N": None}

    def n(v):
        return {"S": None, "N": v}

    rows = [
        ("k1", {"citationCode": s("k1"), "title": s("a b a"), "publishedYear": n("2020")}),
        ("k2", {"citationCode": s("k2"), "title": s("old"), "publishedYear": n("2019")}),
        ("k3", {"citationCode": s("k3"), "title": s("no year")}),
        ("k4", {"citationCode": s("k4"), "title": s("wrong tag"), "publishedYear": s("2020")}),
        ("k5", {"citationCode": s("k5"), "publishedYear": n("2020")}),
        ("k6", {"citationCode": s("k6"), "title": n("7"), "publishedYear": n("2020")}),
    ]
    return spark.createDataFrame(rows, ITEM_TABLE_SCHEMA)


def test_word_count_over_odd_items(spark, scratch):
    items = item_frame(spark)
    assert {r.word: r.n for r in title_word_counts(items, 2020).collect()} == {"a": 2, "b": 1}
    stats = title_word_count_job(items, f"{scratch}/report", 1900)
    assert (stats.items_read, stats.items_of_year, stats.tokens, stats.distinct_words) == (6, 0, 0, 0)


def test_text_files_to_ledger_summary(spark, scratch):
    from recordflow.sources.tables import read_lines

    path = f"{scratch}/LEDGER_E0001_20240101_00000001.DAT"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(ledger_line(*c) for c in LEDGER_CASES) + "\n")
    lines = (read_lines(spark, path)
             .select(F.lit("LEDGER_E0001_20240101_00000001.DAT").alias("file_name"),
                     F.lit("2024-01-02 00:00:00").cast("timestamp").alias("arrived_at"),
                     F.monotonically_increasing_id().alias("line_no"), "line"))
    got = {(r.creditAccount, int(r.total_value))
           for r in ledger.account_summary(lines, "LEDGER_E0001_20240101_00000001.DAT").collect()}
    assert got == {("11100001", 750), ("11100002", 40), ("", 7)}


def test_items_round_trip_through_json_lines(spark, scratch):
    from recordflow.sources.tables import write_items

    items = item_frame(spark)
    write_items(items, f"{scratch}/json", fmt="json")
    back = read_items(spark, f"{scratch}/json", fmt="json")
    def as_set(df):
        return {(r.citation_code, tuple(sorted((k, v.S, v.N) for k, v in r.item.items()))) for r in df.collect()}
    assert as_set(back) == as_set(items)
    # A corrupt line, made up for the test, fails the read instead of
    # becoming a null item.
    with open(f"{scratch}/json/broken.json", "w", encoding="utf-8") as f:
        f.write('{"citation_code": "x", "item": {"title": \n')
    with pytest.raises(Exception):
        read_items(spark, f"{scratch}/json", fmt="json").collect()
