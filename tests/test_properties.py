"""Properties of the column functions on generated text, each batch checked
in one Spark call against a plain-Python statement of the rule."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions.fixed_width import java_trim
from recordflow.functions.numbers import canonical_int32, whole_amount
from recordflow.functions.text import normalized_words, space_tokens
from recordflow.plans import words
from tests.brute import normalized_words as python_normalized_words
from tests.conftest import data_root

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from(list("ab A,.-'\t\n\u00e9\u00c919+\u00a0\u2003\u3000\u200b\u0085")),
               max_size=12)
NUMBERS = st.one_of(st.integers(min_value=-(2 ** 40), max_value=2 ** 40).map(str),
                    st.text(alphabet=st.sampled_from(list("+-0123456789 .\n")), max_size=12))


def java_split(s: str) -> list[str]:
    parts = s.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if s and not s.strip(" "):
        return []
    return parts


def column_of(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_space_tokens_split_like_java(spark, values):
    rows = column_of(spark, values).select("i", space_tokens("v").alias("w")).collect()
    for r in rows:
        assert r.w == java_split(values[r.i])


@SETTINGS
@given(st.lists(NUMBERS, min_size=1, max_size=40))
def test_integer_parsing(spark, values):
    rows = column_of(spark, values).select("i", canonical_int32("v").alias("y"),
                                           whole_amount("v").alias("a")).collect()
    for r in rows:
        v = values[r.i]
        plain = re.fullmatch(r"[+-]?[0-9]+", v) is not None
        y = int(v) if plain and -(2 ** 31) <= int(v) < 2 ** 31 else None
        a = int(v) if plain and -(2 ** 63) <= int(v) < 2 ** 63 else None
        assert r.y == (None if y is None else str(y))
        assert (None if r.a is None else int(r.a)) == a


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("a b\t\x00\x1f \r")), max_size=10), min_size=1, max_size=40))
def test_java_trim(spark, values):
    rows = column_of(spark, values).select("i", java_trim("v").alias("t")).collect()
    control = "".join(chr(c) for c in range(0x21))
    for r in rows:
        assert r.t == values[r.i].strip(control)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_normalized_words(spark, values):
    rows = column_of(spark, values).select("i", normalized_words("v").alias("w")).collect()
    for r in rows:
        assert r.w == python_normalized_words(values[r.i])


def test_word_counts_sum_to_tokens_and_ignore_partitioning(spark):
    items = spark.read.parquet(f"{data_root()}/sf0.01/citation_items.parquet")
    counts = words.title_word_counts(items, 2020)
    tokens = (words.year_title_words(items, 2020).filter("_of_year")
              .select(F.explode("words")).count())
    assert counts.agg(F.sum("n")).first()[0] == tokens
    shuffled = words.title_word_counts(items.repartition(7, "citation_code"), 2020)
    assert sorted(counts.collect()) == sorted(shuffled.collect())


def test_pair_totals_sum_to_entry_total(spark):
    from recordflow.plans import ledger

    lines = spark.read.parquet(f"{data_root()}/sf0.01/ledger_file_lines.parquet")
    totals = ledger.totals_all_accounts(lines).agg(F.sum("total_value"), F.sum("n_entries")).first()
    entries = ledger.good_entries(lines).agg(F.sum("value"), F.count("*")).first()
    assert (int(totals[0]), totals[1]) == (int(entries[0]), entries[1])


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list('ab,"\n \r')), max_size=14), min_size=1, max_size=60))
def test_csv_cells_match_a_plain_scan(spark, values):
    from recordflow.functions.csv_cells import parse_record, quote_transitions
    from tests.brute import scan_cells

    rows = column_of(spark, values).select("i", quote_transitions("v").alias("q"),
                                           parse_record("v").alias("p")).collect()
    for r in rows:
        v = values[r.i]
        cells, _, error = scan_cells(v, False)
        assert (r.q.from_out, r.q.from_in) == (scan_cells(v, False)[1], scan_cells(v, True)[1])
        assert list(r.p.cells) == cells
        assert r.p.error == error
