"""Citation rows from the raw lines of CSV export files.

Input rows are (file_name, line_no, text), one per physical line.  A file
is its lines in line order, each without one trailing carriage return,
joined by newlines, with a leading byte-order mark removed; line 1 is the
header.  A quoted cell may hold newlines, so one record can span lines.

The job runs in four steps, all distributed:

1. each line's quote transition: does it end inside a quoted cell, for
   either start state (two regular-expression tests per line);
2. the state at the start of each line, by a blocked scan over line order
   (``recordflow.operators.scan``), so a huge file is split across tasks;
3. the first line of each record, by the same blocked scan; the lines of
   one record are then joined in order;
4. the cells of each record, mapped to columns by the file's header, which
   is one small row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.csv_cells import UNCLOSED_QUOTE, parse_record, quote_transitions
from recordflow.operators.scan import BLOCK_ROWS, last_marker, two_state_scan
from recordflow.session import checkpointed

# Output column -> header cell naming it in an export file.
EXPORT_COLUMNS = [
    ("title", "Title"),
    ("authors", "Authors"),
    ("abstract", "Abstract"),
    ("published_year", "Published Year"),
    ("journal", "Journal"),
    ("study", "Study"),
    ("tags", "Tags"),
    ("language", "Language"),
    ("accession_no", "Accession No"),
]
# Header cells a file must have for a load.
REQUIRED_HEADERS = ["Title", "Authors", "Abstract", "Published Year", "Journal", "Study", "Tags"]

BOM = "﻿"


def clean_text(text: F.Column, line_no: F.Column) -> F.Column:
    """The line without one trailing carriage return, and without the
    byte-order mark at the start of a file."""
    no_cr = F.regexp_replace(text, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, r"\A\x{FEFF}", "")).otherwise(no_cr)


def export_records(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Records of the export files: (file_name, line_no of the record's
    first line, n_lines, unclosed, text), checkpointed.

    A record is ``unclosed`` when its last line ends inside a quoted cell,
    which happens only when a quote never closes and the record runs to the
    end of its file.  Such a record gets no text (its first line only), so
    it is never gathered in one task; the lines of every other record are
    joined in order.  The quote state of every line is computed on narrow
    rows (file, line, two flags) and checkpointed before the text is joined
    back, so the scans run once.  ``block_rows`` is the number of line
    numbers scanned together in one task."""
    cleaned = lines.select("file_name", "line_no", clean_text(F.col("text"), F.col("line_no")).alias("text"))
    moves = checkpointed(cleaned.select("file_name", "line_no", quote_transitions("text").alias("_t"))
                         .select("file_name", "line_no", F.col("_t.from_out").alias("_to_out"),
                                 F.col("_t.from_in").alias("_to_in")))
    starts = two_state_scan(moves, "file_name", "line_no", "_to_out", "_to_in", out="_inside",
                            block_rows=block_rows)
    ends = starts.withColumn("_ends_inside", F.when(F.col("_inside"), F.col("_to_in")).otherwise(F.col("_to_out")))
    state = checkpointed(last_marker(ends, "file_name", "line_no", ~F.col("_inside"), out="record_line",
                                     block_rows=block_rows)
                         .select("file_name", "line_no", "record_line", "_ends_inside"))
    key = ["file_name", "record_line"]
    shape = (state.groupBy(*key)
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.max_by("_ends_inside", "line_no").alias("unclosed")))
    placed = cleaned.join(state.select("file_name", "line_no", "record_line"), ["file_name", "line_no"])
    closed = shape.filter(~F.col("unclosed")).select(*key)
    texts = (placed.join(closed, key, "left_semi")
             .groupBy(*key)
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"))
             .select(*key, F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text")))
    firsts = (placed.filter(F.col("line_no") == F.col("record_line"))
              .select(*key, F.col("text").alias("_first_text")))
    records = (shape.join(firsts, key)
               .join(texts, key, "left")
               .select("file_name", F.col("record_line").alias("line_no"), "n_lines", "unclosed",
                       F.when(F.col("unclosed"), F.col("_first_text")).otherwise(F.col("text")).alias("text")))
    return checkpointed(records)


def parse_exports(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined).

    accepted: file_name, line_no and the nine citation columns, taken by
    header name (a missing header or an empty cell gives null).
    quarantined: file_name, line_no, reason and the record text (the first
    line only for an unclosed quote), for records whose cell count differs
    from the header's, with text after a closing quote or a quote that never
    closes, or of a file without line 1.  A record that is one
    empty line is skipped.  The header table has one small row per file.
    """
    records = export_records(lines, block_rows)
    parsed = (records.filter(~((F.col("n_lines") == 1) & (F.col("text") == "")))
              .withColumn("_p", F.when(~F.col("unclosed"), parse_record("text"))))
    headers = (parsed.filter(F.col("line_no") == 1)
               .select("file_name", F.col("_p.cells").alias("header")))
    body = parsed.filter(F.col("line_no") > 1).join(headers, "file_name", "left")
    cells = F.col("_p.cells")
    count_error = F.when(F.size(cells) != F.size("header"),
                         F.format_string("%d cells where the header has %d", F.size(cells), F.size("header")))
    no_header = F.when(F.col("header").isNull(), F.lit("file has no header line"))
    unclosed = F.when(F.col("unclosed"), F.lit(UNCLOSED_QUOTE))
    reason = F.coalesce(no_header, unclosed, F.col("_p.error"), count_error)
    checked = body.withColumn("reason", reason)
    picks = []
    for column, name in EXPORT_COLUMNS:
        idx = F.array_position("header", F.lit(name)).cast("int")
        cell = F.when(idx > 0, F.try_element_at(cells, idx))
        picks.append(F.nullif(cell, F.lit("")).alias(column))
    accepted = checked.filter(F.col("reason").isNull()).select("file_name", "line_no", *picks)
    quarantined = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "text")
    return accepted, quarantined


def audit_exports(lines: DataFrame) -> DataFrame:
    """Per file: lines, byte-order mark, whether every line ends with a
    carriage return, the header cells (split on ',') and the required
    headers it lacks."""
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bool_and(F.col("text").endswith("\r")).alias("crlf"),
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("_first"))
    first = F.col("_first")
    header_text = F.regexp_replace(F.regexp_replace(first, r"\A\x{FEFF}", ""), r"\r\z", "")
    header = F.split(header_text, ",", -1)
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return per_file.select(
        "file_name", "n_lines",
        F.coalesce(first.startswith(BOM), F.lit(False)).alias("has_bom"),
        "crlf",
        header.alias("header"),
        F.filter(required, lambda h: ~F.coalesce(F.array_contains(header, h), F.lit(False))).alias("missing"))
