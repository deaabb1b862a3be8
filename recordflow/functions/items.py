"""Sparse, tagged items: ``map<string, struct<S: string, N: string>>``.

Each value of an item map normally has exactly one field set: ``S`` for text
and ``N`` for a number held as its canonical decimal text.  An absent
attribute is a missing key, never a null value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTE_VALUE = T.StructType([
    T.StructField("S", T.StringType(), True),
    T.StructField("N", T.StringType(), True),
])
ITEM_TYPE = T.MapType(T.StringType(), ATTRIBUTE_VALUE, True)
ITEM_TABLE_SCHEMA = T.StructType([
    T.StructField("citation_code", T.StringType(), True),
    T.StructField("item", ITEM_TYPE, True),
])

# Key attribute and the attributes a citation load writes, in load order.
KEY_ATTRIBUTE = "citationCode"
TEXT_ATTRIBUTES = ["title", "authors", "abstract", "journal", "study", "tags"]
YEAR_ATTRIBUTE = "publishedYear"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_value(c: Column | str) -> Column:
    """An ``S`` value, or null when the text is null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.struct(c.alias("S"), F.lit(None).cast("string").alias("N")))


def number_value(text: Column | str) -> Column:
    """An ``N`` value holding ``text``, or null when it is null."""
    text = _col(text)
    return F.when(text.isNotNull(), F.struct(F.lit(None).cast("string").alias("S"), text.alias("N")))


def build_item(pairs: list[tuple[str, Column]]) -> Column:
    """A sparse item from (attribute, value) pairs; null values are left out."""
    flat = []
    for name, value in pairs:
        flat += [F.lit(name), value]
    return F.map_filter(F.create_map(*flat), lambda k, v: v.isNotNull())


def attribute(item: Column | str, name: str) -> Column:
    """The tagged value of one attribute, null when the key is absent."""
    return F.try_element_at(_col(item), F.lit(name))


def text_of(item: Column | str, name: str) -> Column:
    """The ``S`` field of an attribute (null when absent or not text)."""
    return attribute(item, name).getField("S")


def number_of(item: Column | str, name: str) -> Column:
    """The ``N`` field of an attribute (null when absent or not a number)."""
    return attribute(item, name).getField("N")


def value_tag(value: Column) -> Column:
    """``'S'``, ``'N'`` or ``'SN'`` by the fields set; null when neither is
    set or the value itself is null."""
    s_set = value.getField("S").isNotNull()
    n_set = value.getField("N").isNotNull()
    return (F.when(s_set & n_set, F.lit("SN"))
            .when(s_set, F.lit("S"))
            .when(n_set, F.lit("N")))


def without_key(item: Column | str) -> Column:
    """The item with its key attribute removed."""
    return F.map_filter(_col(item), lambda k, v: k != KEY_ATTRIBUTE)


def content_fingerprint(item: Column | str) -> Column:
    """An order-independent, exact form of an item without its key: its
    entries sorted by attribute name.  Equal fingerprints mean equal
    attributes with equal ``S`` and ``N`` values (null equals null)."""
    entries = F.map_entries(without_key(item))
    return F.array_sort(F.transform(entries, lambda e: F.struct(
        e["key"].alias("k"), e["value"]["S"].alias("s"), e["value"]["N"].alias("n"),
        e["value"].isNull().alias("z"))))
