"""Raw files read in several pieces give the lines that plain Python reads."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from recordflow.sources.raw_lines import load_export_files, load_ledger_files, numbered_lines

#: Made-up files: every kind of line end, marks, empty lines and long ones.
ENDS = ["\n", "\r\n", "\r", "\n\n", "\r\n\r\n"]


def made_up_text(seed: int) -> str:
    draw = random.Random(seed)
    text = "".join("é x,\""[draw.randrange(5)] * draw.randrange(0, 40) + draw.choice(ENDS) for _ in range(60))
    return "﻿" * (seed % 2) + text + "end" * (seed % 3 == 0)


@pytest.fixture
def small_pieces(spark):
    """Splits far smaller than the files, so that each is read in several tasks."""
    names = {"spark.sql.files.maxPartitionBytes": "331", "spark.sql.files.openCostInBytes": "100"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
        file.write(text)


def lines_of(text: str, end: str) -> list[str]:
    lines = re.split(end, text)
    return lines[:-1] if lines[-1] == "" else lines


def test_ledger_files_of_many_pieces(spark, scratch, small_pieces):
    landed = dt.datetime(2024, 2, 3, 4, 5, 6, 700008, tzinfo=dt.timezone.utc)
    folders = {landed: "20240203T040506.700008Z", landed + dt.timedelta(days=1): "20240204T040506.700008Z"}
    texts = {(f"LEDGER {seed}%20+é.DAT", at): made_up_text(seed + 10 * at.day) for seed in range(2) for at in folders}
    for (name, at), text in texts.items():
        write(f"{scratch}/in/{folders[at]}", name, text)
    write(f"{scratch}/in/{folders[landed]}", "empty.DAT", "")
    table = load_ledger_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert table.columns == ["file_name", "arrived_at", "line_no", "line"]
    found = sorted((r.file_name, r.arrived_at.astimezone(dt.timezone.utc), r.line_no, r.line) for r in table.collect())
    assert found == sorted((name, at, n, line) for (name, at), text in texts.items()
                           for n, line in enumerate(lines_of(text.removeprefix("﻿"), "\r\n|\n|\r"), 1))


def test_export_files_keep_marks_and_carriage_returns(spark, scratch, small_pieces):
    texts = {f"export_{seed}.csv": made_up_text(seed) for seed in range(3)} | {"one.csv": "﻿\n", "two.csv": "﻿a"}
    for name, text in texts.items():
        write(f"{scratch}/in", name, text)
    table = load_export_files(spark, f"{scratch}/in", f"{scratch}/out")
    found = sorted((r.file_name, r.line_no, r.text) for r in table.collect())
    assert found == sorted((name, n, line) for name, text in texts.items() for n, line in enumerate(lines_of(text, "\n"), 1))


def test_a_folder_without_files_has_no_lines(spark, scratch):
    assert numbered_lines(spark, scratch).collect() == []
