"""Finding licence notices with ordered signature rules.

Rules are regular expressions over the words of a text.  A rule runs only if
the text holds its keyword, so most texts cost one pass over their words.  Where
detections overlap, one that lies inside a detection of higher priority is
dropped; notices that a policy names outright are always kept.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.columns import named, with_columns
from recordflow.llm.licence_signatures import signatures
from recordflow.sources.tables import read_table

#: Notices that count wherever their words stand in a row: words, label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licence families: label, keyword, names as regular expressions over words.
FAMILIES = [
    ("mit", "mit", ["mit"]),
    ("apache-2", "apache", ["apache 2(?: 0)?", "apache software 2(?: 0)?", "apache version 2(?: 0)?"]),
    ("apache-1.1", "apache", ["apache 1 1", "apache software 1 1"]),
    ("bsd-2-clause", "bsd", ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"]),
    ("bsd-3-clause", "bsd", ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"]),
    ("bsd-4-clause", "bsd", ["bsd 4 clause", "4 clause bsd", "original bsd"]),
    ("0bsd", "0bsd", ["0bsd"]),
    ("isc", "isc", ["isc"]),
    ("gpl-2", "gpl", ["gpl v?2(?: 0)?(?: only)?", "gnu gpl v(?:ersion )?2"]),
    ("gpl-3", "gpl", ["gpl v?3(?: 0)?(?: only)?", "gnu gpl v(?:ersion )?3"]),
    ("gpl-2", "gnu", ["gnu general public (?:license )?v(?:ersion )?2"]),
    ("gpl-3", "gnu", ["gnu general public (?:license )?v(?:ersion )?3"]),
    ("lgpl-2.1", "lgpl", ["lgpl v?2 1(?: only)?"]),
    ("lgpl-3", "lgpl", ["lgpl v?3(?: 0)?(?: only)?"]),
    ("lgpl-2.1", "lesser", ["gnu lesser general public (?:license )?v(?:ersion )?2 1"]),
    ("lgpl-3", "lesser", ["gnu lesser general public (?:license )?v(?:ersion )?3"]),
    ("agpl-3", "agpl", ["agpl v?3(?: 0)?(?: only)?"]),
    ("agpl-3", "affero", ["gnu affero general public (?:license )?v(?:ersion )?3"]),
    ("mpl-1.1", "mozilla", ["mozilla public (?:license )?v(?:ersion )?1 1"]),
    ("mpl-2", "mozilla", ["mozilla public (?:license )?v(?:ersion )?2(?: 0)?"]),
    ("mpl-2", "mpl", ["mpl 2(?: 0)?"]),
    ("epl-1", "eclipse", ["eclipse public (?:license )?v?(?:ersion )?1(?: 0)?"]),
    ("epl-2", "eclipse", ["eclipse public (?:license )?v?(?:ersion )?2(?: 0)?"]),
    ("cddl-1", "cddl", ["cddl 1(?: [01])?"]),
    ("artistic-2", "artistic", ["artistic 2(?: 0)?", "perl artistic"]),
    ("zlib", "zlib", ["zlib(?: libpng)?"]),
    ("boost-1", "boost", ["boost software 1(?: 0)?", "boost software"]),
    ("unlicense", "unlicense", ["unlicense"]),
    ("wtfpl", "wtfpl", ["wtfpl"]),
    ("postgresql", "postgresql", ["postgresql"]),
    ("ofl-1.1", "ofl", ["ofl 1 1", "sil ofl"]),
    ("ofl-1.1", "sil", ["sil open font"]),
    ("cc0", "cc0", ["cc0(?: 1 0)?"]),
    ("cc-by", "cc", ["cc by(?! (?:nc|nd|sa)\\b)(?: [1-4] [05])?"]),
    ("cc-by-sa", "cc", ["cc by sa(?: [1-4] [05])?"]),
    ("cc-by-nd", "cc", ["cc by nd(?: [1-4] [05])?"]),
    ("cc-by-nc", "cc", ["cc by nc(?! (?:nd|sa)\\b)(?: [1-4] [05])?"]),
    ("cc-by-nc-sa", "cc", ["cc by nc sa(?: [1-4] [05])?"]),
    ("cc-by-nc-nd", "cc", ["cc by nc nd(?: [1-4] [05])?"]),
    ("cc-by", "creative", ["creative commons attribution(?! (?:non|share|no)\\w*)(?: [1-4] [05])?"]),
    ("cc-by-sa", "creative", ["creative commons attribution share ?alike"]),
    ("cc-by-nd", "creative", ["creative commons attribution no ?deriv\\w+"]),
    ("cc-by-nc", "creative", ["creative commons attribution non ?commercial(?! (?:share|no)\\w*)"]),
    ("cc-by-nc-sa", "creative", ["creative commons attribution non ?commercial share ?alike"]),
    ("cc-by-nc-nd", "creative", ["creative commons attribution non ?commercial no ?deriv\\w+"]),
]

#: Wordings around a licence name, surest first: pattern, confidence.
WORDINGS = [
    ("spdx license identifier {name}", 1.0),
    ("(?:licensed|released|distributed|available|published|shared) under (?:the )?(?:terms of (?:the )?)?{name}(?: license| licence)?", 0.95),
    ("under (?:the )?{name} (?:license|licence)", 0.9),
    ("(?:license|licence) {name}", 0.8),
    ("{name} (?:license|licence)", 0.7),
]


@dataclass(frozen=True)
class Rule:
    """A signature; of two rules the one listed first has priority."""

    label: str
    keyword: str
    pattern: re.Pattern
    confidence: float
    base: bool = False


def _compiled(words: str) -> re.Pattern:
    # Overlapping places of the same signature are all found.
    return re.compile(f"(?= ({words}) )")


def signature_rules(phrases: dict[str, str] = PHRASES) -> list[Rule]:
    """All rules in order of priority: the ``phrases``, then the signatures of
    notices, a longer one being surer, then every licence name in every wording,
    surest wording first."""
    rules = [Rule(label, words.split()[-1], _compiled(re.escape(words).replace("\\ ", " ")), 1.0, True)
             for words, label in phrases.items()]
    rules += [Rule(label, keyword, _compiled(words), round(1 - 0.7 ** len(words.split()), 2))
              for label, keyword, words in signatures()]
    for wording, confidence in WORDINGS:
        rules += [Rule(label, keyword, _compiled(wording.format(name=f"(?:{name})")), confidence)
                  for label, keyword, names in FAMILIES for name in names]
    return rules


DETECTION = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                       ("confidence", pa.float64()), ("base", pa.bool_())])
SCAN = pa.struct([("n_words", pa.int64()), ("detections", pa.list_(DETECTION))])
SCAN_TYPE = ("struct<n_words:bigint,detections:array<struct<label:string,start:bigint,`end`:bigint,"
             "confidence:double,base:boolean>>>")
#: Lower-cases A-Z and makes a space of every other ASCII byte that is neither letter nor digit.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Cover:
    """Detections so far that lie in no other one, by place: their starts and
    their ends both rise."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def holds(self, start: int, end: int) -> bool:
        """Whether one of them contains the stretch."""
        before = bisect_right(self.starts, start)
        return before > 0 and self.ends[before - 1] >= end

    def add(self, start: int, end: int) -> None:
        if not self.holds(start, end):
            first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
            self.starts[first:last], self.ends[first:last] = [start], [end]


def scan_text(text: str | None, rules: list[Rule], keywords: frozenset[str]) -> dict:
    """Word count and detections of one text; places are word numbers."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()
    present = keywords.intersection(words)
    kept: list[tuple[int, int, Rule]] = []
    cover = Cover()
    if present:
        line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
        for rule in rules:
            if rule.keyword.encode() not in present:
                continue
            seen_at, seen = 0, 0
            for match in rule.pattern.finditer(line):
                seen += line.count(" ", seen_at, match.start())
                seen_at = match.start()
                end = seen + match[1].count(" ") + 1
                if rule.base or not cover.holds(seen, end):
                    kept.append((seen, end, rule))
                    cover.add(seen, end)
    kept.sort(key=lambda d: d[:2])
    return {"n_words": len(words), "detections": [
        {"label": r.label, "start": s, "end": e, "confidence": r.confidence, "base": r.base} for s, e, r in kept]}


def licence_scan(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Scan of a text column: ``n_words`` and ``detections``."""
    phrases = dict(phrases)

    def scan(texts: pa.Array) -> pa.Array:
        rules = signature_rules(phrases)
        keywords = frozenset(rule.keyword.encode() for rule in rules)
        return pa.array([scan_text(t.as_py(), rules, keywords) for t in texts], SCAN)

    return F.arrow_udf(scan, SCAN_TYPE)(text)


def scanned_licences(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Scan every row's whole text.

    Returns the rows with ``n_words`` and ``detections`` (label, start and end
    in words, confidence, base), ordered by place; columns of these names are
    replaced.  Null and empty texts have no words and no detections; repeated
    rows are scanned alike.
    """
    scanned = with_columns(docs, licence_scan_result=licence_scan(named(text)))
    return with_columns(scanned, n_words=F.col("licence_scan_result.n_words"),
                        detections=F.col("licence_scan_result.detections")).drop("licence_scan_result")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in every document, with the places of the notices that
    the corpus policy names."""
    found = scanned_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("detections", lambda d: d["base"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda d: d["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
