"""Fixed-width ledger lines: layout, line kinds and typed fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set Java's String.trim removes.  Spark's
# trim removes spaces only, so fields are stripped of this set instead.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A line starting with this marker is a file header, wherever it sits.
HEADER_PREFIX = "FHA000000"
# Entry lines are strictly longer than this many characters.
MIN_ENTRY_LENGTH = 130


@dataclass(frozen=True)
class Field:
    """A positional field: 0-based begin and exclusive end, in characters."""

    begin: int
    end: int


# Character positions of an entry line.
LEDGER_LAYOUT: dict[str, Field] = {
    "entity": Field(3, 8),
    "posting_date": Field(8, 16),
    "journal_no": Field(16, 28),
    "batch": Field(28, 37),
    "debitAccount": Field(37, 67),
    "creditAccount": Field(68, 98),
    "currency": Field(98, 101),
    "cost_centre": Field(101, 116),
    "amount": Field(116, 130),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends (a no-break space
    stays).  A blank field gives ``''``."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def slice_field(line: Column | str, field: Field) -> Column:
    """Cut a positional field from a line and strip it.  Positions count
    characters (code points), not bytes."""
    return java_trim(F.substring(_col(line), field.begin + 1, field.end - field.begin))


def ledger_field(line: Column | str, name: str) -> Column:
    return slice_field(line, LEDGER_LAYOUT[name])


def is_header_line(line: Column | str) -> Column:
    return _col(line).startswith(HEADER_PREFIX)


def is_entry_line(line: Column | str,
                  header_prefix: str = HEADER_PREFIX,
                  min_length: int = MIN_ENTRY_LENGTH) -> Column:
    """Entry lines do not start with the header marker and are strictly
    longer than ``min_length``; a long trailer therefore counts as an entry."""
    line = _col(line)
    return ~line.startswith(header_prefix) & (F.length(line) > min_length)


def yyyymmdd(c: Column | str) -> Column:
    """A ``YYYYMMDD`` text as a date, null unless it is a valid calendar date."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def file_entity(file_name: Column | str) -> Column:
    """Entity of a ``LEDGER_<entity>_<YYYYMMDD>_<n>.DAT`` file name."""
    return F.split_part(_col(file_name), F.lit("_"), F.lit(2))


def file_business_date(file_name: Column | str) -> Column:
    """Business date written after the second ``_`` of a ledger file name."""
    return yyyymmdd(F.substring(F.split_part(_col(file_name), F.lit("_"), F.lit(3)), 1, 8))
