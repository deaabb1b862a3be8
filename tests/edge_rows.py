"""Builders of small rows for tests."""

from __future__ import annotations


def ledger_line(prefix: str, debit: str, credit: str, amount: str, length: int) -> str:
    """A fixed-width line: accounts left-aligned at 37 and 68, the amount
    right-aligned to end at 130, padded with spaces to ``length``."""
    if length == 0:
        return ""
    line = prefix.ljust(37) + debit.ljust(30) + " " + credit.ljust(30) + " " * 18 + amount.rjust(14)
    return line.ljust(length)
