"""Whole-number parsing with the exact rules of the source systems.

Spark's own casts trim white space and accept forms such as ``' 2020'`` or
``'2020\\n'``.  The loaders accept only an optional sign followed by ASCII
digits, and reject values outside the target integer range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits, anchored at both ends of the
# text (``$`` would let a final newline through).
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_signed_digits(c: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits only."""
    return _col(c).rlike(SIGNED_DIGITS)


def parse_int32(c: Column | str) -> Column:
    """Signed 32-bit integer, or null when the text is not a plain integer
    or does not fit."""
    c = _col(c)
    return F.when(is_signed_digits(c), c.try_cast("int"))


def parse_int64(c: Column | str) -> Column:
    """Signed 64-bit integer, or null when the text is not a plain integer
    or does not fit."""
    c = _col(c)
    return F.when(is_signed_digits(c), c.try_cast("bigint"))


def canonical_int32(c: Column | str) -> Column:
    """Canonical decimal text of a 32-bit integer (``'+2020'`` and
    ``'02020'`` give ``'2020'``), null when it does not parse."""
    return parse_int32(c).cast("string")


def whole_amount(c: Column | str) -> Column:
    """A whole amount of minor units as ``decimal(28,0)``; null when the
    text is not a 64-bit integer.  Sums of it are ``decimal(38,0)``."""
    return parse_int64(c).cast("decimal(28,0)")
