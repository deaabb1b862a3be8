"""RFC 4180 cell scanning for one line or one record of a CSV export, as
Spark expressions.

',' separates cells.  A cell starting with '"' is quoted up to an unpaired
'"'; inside it '""' is one quote and commas and newlines are data.  Text
after a closing quote, up to the next comma, is kept but marks the record
malformed.  A quote inside an unquoted cell is data.

The patterns use possessive quantifiers, so each cell is read one way only
(a '"' inside a quoted cell is a doubled quote when the next character is
'"', else the closing quote) and matching stays linear in the text.  They
run as Java regular expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_AFTER_QUOTE = "text after closing quote"
UNCLOSED_QUOTE = "unclosed quote"

# Inside a quoted cell: characters other than '"', or doubled quotes.
_QUOTED_BODY = r'(?:[^"]|"")*+'
# Complete cells, each followed by its comma, from the start of a cell.
_CELLS = r'(?:(?:"' + _QUOTED_BODY + r'"[^,]*+|[^,"][^,]*+|),)*+'
# A text that, read from the start of a cell, ends inside a quoted cell.
ENDS_INSIDE_FROM_OUT = r'\A' + _CELLS + '"' + _QUOTED_BODY + r'\z'
# A text that, read from inside a quoted cell, ends inside a quoted cell.
ENDS_INSIDE_FROM_IN = r'\A' + _QUOTED_BODY + r'(?:\z|"[^,]*+,' + _CELLS + '"' + _QUOTED_BODY + r'\z)'
# One raw cell after its leading comma; the record is prefixed with ','.
_RAW_CELL = r'\G,("' + _QUOTED_BODY + r'"[^,]*+|"' + _QUOTED_BODY + r'|[^,"][^,]*+|)'
_CLOSED = r'\A"(' + _QUOTED_BODY + r')"([^,]*+)\z'
_UNCLOSED = r'\A"(' + _QUOTED_BODY + r')\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_transitions(text: Column | str) -> Column:
    """struct(from_out, from_in): does the line end inside a quoted cell
    when it starts outside (at a cell start), and when it starts inside
    one?"""
    text = _col(text)
    return F.struct(text.rlike(ENDS_INSIDE_FROM_OUT).alias("from_out"),
                    text.rlike(ENDS_INSIDE_FROM_IN).alias("from_in"))


def _cell_value(raw: Column) -> Column:
    closed = raw.rlike(_CLOSED)
    unclosed = raw.rlike(_UNCLOSED)
    content_closed = F.regexp_replace(F.regexp_extract(raw, _CLOSED, 1), '""', '"')
    tail = F.regexp_extract(raw, _CLOSED, 2)
    content_open = F.regexp_replace(F.regexp_extract(raw, _UNCLOSED, 1), '""', '"')
    return (F.when(closed, F.concat(content_closed, tail))
            .when(unclosed, content_open)
            .otherwise(raw))


def parse_record(text: Column | str) -> Column:
    """struct(cells, error): the cell values of a record and its first
    malformation (text after a closing quote, else an unclosed quote), or
    null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(text)), F.lit(_RAW_CELL), 1)
    cells = F.transform(raw, _cell_value)
    after_quote = F.exists(raw, lambda c: c.rlike(_CLOSED) & (F.regexp_extract(c, _CLOSED, 2) != ""))
    unclosed = F.element_at(raw, -1).rlike(_UNCLOSED)
    error = (F.when(after_quote, F.lit(TEXT_AFTER_QUOTE))
             .when(unclosed, F.lit(UNCLOSED_QUOTE)))
    return F.struct(cells.alias("cells"), error.alias("error"))
