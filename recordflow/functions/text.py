"""Word, name and tag splitting for citation text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions, as Spark evaluates them.
WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"
EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
EDGE_NON_WORD = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
NON_WHITE_SPACE_RUN = r"[^\p{IsWhite_Space}]+"

# Author lists end with this marker when they were cut short.
ET_AL = "et al."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(c: Column | str) -> Column:
    """Split text on single U+0020 spaces the way Java's ``split(" ")`` does.

    Case, punctuation, tabs and newlines stay inside words.  Leading and
    inner empty strings are words, trailing ones are dropped, so a
    non-empty all-space text gives no words and ``''`` gives one empty word.
    A null text gives null (no words once exploded).
    """
    c = _col(c)
    return (F.when((c != "") & (F.rtrim(c) == ""), F.array().cast("array<string>"))
            .otherwise(F.split(F.rtrim(c), " ")))


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), EDGE_WHITE_SPACE, "")


def normalized_words(c: Column | str) -> Column:
    """Case-folded words: lower-cased, split on runs of Unicode white space,
    stripped of surrounding characters that are neither letters nor digits,
    empty pieces dropped.  Order and repeats are kept."""
    pieces = F.split(F.lower(_col(c)), WHITE_SPACE_RUN)
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, EDGE_NON_WORD, ""))
    return F.filter(stripped, lambda p: p != "")


def author_names(c: Column | str) -> Column:
    """Author names of a ``'; '``-joined list: pieces split on ``;``,
    stripped of white space, without empty pieces and the ``et al.`` marker."""
    pieces = F.transform(F.split(_col(c), ";"), strip_white_space)
    return F.filter(pieces, lambda p: (p != "") & (p != ET_AL))


def tag_names(c: Column | str) -> Column:
    """Topic tags of a tag string joined by ``,`` or ``;``, stripped of white
    space, without empty pieces."""
    pieces = F.transform(F.split(_col(c), "[,;]"), strip_white_space)
    return F.filter(pieces, lambda p: p != "")


def word_run_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters; null for null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.size(F.regexp_extract_all(c, F.lit(f"({NON_WHITE_SPACE_RUN})"), 1)))
