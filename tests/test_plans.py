"""Physical plan shapes of the main jobs: no Python evaluation, no
cartesian or nested-loop joins, the expected number of shuffles, and
filters pushed into the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from recordflow.plans import ledger, words
from tests.conftest import data_root

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def exchanges(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def tables(spark, name):
    return spark.read.parquet(f"{data_root()}/sf0.01/{name}.parquet")


def test_word_count_has_one_shuffle_and_partial_aggregation(spark):
    plan = plan_of(words.title_word_counts(tables(spark, "citation_items"), 2020))
    assert exchanges(plan) == 1
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) == 2
    assert not any(b in plan for b in BANNED)


def test_ledger_totals_prune_columns_and_push_filters(spark):
    plan = plan_of(ledger.totals_all_accounts(tables(spark, "ledger_file_lines")))
    assert "StringStartsWith(line,FHA000000)" in plan
    assert re.search(r"ReadSchema: struct<file_name:string,arrived_at:timestamp,line_no:bigint,line:string>", plan)
    # Latest-delivery keys, copy removal and the totals: three shuffles, all
    # hash aggregates with a partial step.
    assert exchanges(plan) == 3
    assert "SortAggregate" not in plan
    assert not any(b in plan for b in BANNED)


@pytest.mark.parametrize("job", [
    ledger.trial_balance, ledger.file_check, ledger.amount_quarantine, ledger.repeated_lines,
    ledger.account_format_check, ledger.daily_totals, ledger.reversal_matching,
])
def test_ledger_jobs_stay_in_the_jvm(spark, job):
    plan = plan_of(job(tables(spark, "ledger_file_lines")))
    assert not any(b in plan for b in BANNED)


def test_csv_parsing_stays_in_the_jvm(spark):
    from recordflow.sources.csv_records import parse_exports

    accepted, quarantined = parse_exports(tables(spark, "citation_export_lines"))
    for df in (accepted, quarantined):
        assert not any(b in plan_of(df) for b in BANNED)
