"""Jobs over the sparse item table (citation_code, item).

The item map is read with built-in map functions; nothing leaves the JVM.
A key that an item lacks reads as null, so missing and mistyped attributes
never fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.items import (
    ATTRIBUTE_VALUE,
    KEY_ATTRIBUTE,
    TEXT_ATTRIBUTES,
    YEAR_ATTRIBUTE,
    attribute,
    content_fingerprint,
    number_of,
    text_of,
    value_tag,
)
from recordflow.functions.numbers import parse_int32
from recordflow.functions.text import author_names, tag_names
from recordflow.operators.components import connected_components
from recordflow.operators.influence import network_influence
from recordflow.session import checkpointed
from recordflow.sources.tables import read_items, read_table

ITEMS_TABLE = "citation_items"


def flatten(items: DataFrame) -> DataFrame:
    """One typed row per item: the text attributes as columns and the year
    as a 32-bit integer (null when absent or not a plain integer)."""
    cols = [F.col("citation_code")]
    for name in TEXT_ATTRIBUTES:
        cols.append(text_of("item", name).alias(name))
        if name == "abstract":
            cols.append(parse_int32(number_of("item", YEAR_ATTRIBUTE)).alias("published_year"))
    return items.select(*cols)


def attributes(items: DataFrame) -> DataFrame:
    """One row per (item, attribute): its type tag and value (S text, else N
    text)."""
    entries = items.select("citation_code", F.explode("item").alias("attribute", "v"))
    return entries.select("citation_code", "attribute", value_tag(F.col("v")).alias("tag"),
                          F.coalesce(F.col("v.S"), F.col("v.N")).alias("value"))


def schema_profile(items: DataFrame) -> DataFrame:
    """Items holding each attribute under each type tag."""
    return (attributes(items).groupBy("attribute", "tag")
            .agg(F.count(F.lit(1)).alias("n_items")))


def invalid_items(items: DataFrame) -> DataFrame:
    """(citation_code, reason) for every broken convention of an item."""
    item = F.col("item")
    year = attribute(item, YEAR_ATTRIBUTE)
    title = attribute(item, "title")
    key = attribute(item, KEY_ATTRIBUTE)
    has_title = F.map_contains_key(item, F.lit("title"))
    empty_value = F.exists(F.map_values(item), lambda v: v.isNull() | (v["S"].isNull() & v["N"].isNull()))
    reasons = F.array_compact(F.array(
        F.when(F.map_contains_key(item, F.lit(YEAR_ATTRIBUTE)) & year["N"].isNull(), F.lit("year_not_number")),
        F.when(~has_title, F.lit("no_title")),
        F.when(has_title & title["S"].isNull(), F.lit("title_not_text")),
        F.when(empty_value, F.lit("empty_value")),
        F.when(~F.coalesce(key["S"] == F.col("citation_code"), F.lit(False)), F.lit("key_mismatch"))))
    return items.select("citation_code", F.explode(reasons).alias("reason"))


def duplicate_groups(items: DataFrame) -> DataFrame:
    """Groups of two or more items equal in every attribute but their key:
    first_code, n_items and the sorted codes."""
    keyed = items.select("citation_code", content_fingerprint("item").alias("fp"))
    return (keyed.groupBy("fp")
            .agg(F.count(F.lit(1)).alias("n_items"), F.min("citation_code").alias("first_code"),
                 F.array_sort(F.collect_list("citation_code")).alias("codes"))
            .filter(F.col("n_items") >= 2)
            .select("first_code", "n_items", "codes"))


def dedup_items(items: DataFrame) -> DataFrame:
    """The item table without repeated loads: of each group of items equal
    in every attribute but their key, only the smallest key stays.

    A minimum per fingerprint is a partially aggregated hash aggregate, so a
    heavily repeated item is reduced on every partition."""
    best = (items.select(content_fingerprint("item").alias("fp"),
                         F.struct("citation_code", "item").alias("row"))
            .groupBy("fp").agg(F.min_by("row", F.col("row.citation_code")).alias("row")))
    return best.select("row.citation_code", "row.item")


def json_lines(items: DataFrame) -> DataFrame:
    """Each item as a JSON line ``{"Item": {attr: {"S": ..} or {"N": ..}}}``;
    unset fields are left out, so a value with neither is ``{}``."""
    empty = F.struct(F.lit(None).cast("string").alias("S"), F.lit(None).cast("string").alias("N"))
    item = F.transform_values("item", lambda k, v: F.coalesce(v, empty).cast(ATTRIBUTE_VALUE))
    return items.select(F.to_json(F.struct(item.alias("Item"))).alias("line"))


def journal_year_counts(items: DataFrame) -> DataFrame:
    """Item counts per (journal, year), per journal and overall.  Without items,
    the overall count is 0 and stands alone."""
    base = items.select(text_of("item", "journal").alias("journal"),
                        parse_int32(number_of("item", YEAR_ATTRIBUTE)).alias("year"))
    journal, year = F.col("journal"), F.col("year")
    counts = base.groupingSets([[journal, year], [journal]], journal, year).agg(
        F.when(F.grouping("year") == 0, "journal_year").otherwise("journal").alias("level"), F.count(F.lit(1)).alias("n"))
    overall = base.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("journal"), F.lit(None).cast("int").alias("year"), "n")
    return counts.select("level", "journal", "year", "n").unionByName(overall)


def item_authors(items: DataFrame) -> DataFrame:
    """(citation_code, authors): each item's distinct author names."""
    return items.select("citation_code", F.array_distinct(author_names(text_of("item", "authors"))).alias("authors"))


def author_counts(items: DataFrame) -> DataFrame:
    """Items each author appears on; a name repeated in one item counts once."""
    exploded = item_authors(items).select("citation_code", F.explode("authors").alias("author"))
    return exploded.groupBy("author").agg(F.count(F.lit(1)).alias("n_items"))


def tag_counts(items: DataFrame) -> DataFrame:
    """Items carrying each topic tag."""
    tags = items.select("citation_code", F.explode(F.array_distinct(tag_names(text_of("item", "tags")))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_items"))


def coauthor_pairs(items: DataFrame) -> DataFrame:
    """Items shared by each unordered pair of different authors.

    Pairs are formed within one item's own author list (at most a few dozen
    names), then counted like words."""
    authors = item_authors(items).select(F.array_sort("authors").alias("authors"))
    firsts = authors.select("authors", F.posexplode("authors").alias("place", "author_a"))
    pairs = firsts.select("author_a", F.explode(F.slice("authors", F.col("place") + 2, F.size("authors"))).alias("author_b"))
    return pairs.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("n_items"))


def author_influences(items: DataFrame) -> DataFrame:
    """Influence of every author in the co-authorship network, in which links
    weigh as many items as the two authors share: (author, influence)."""
    authors = item_authors(items).select(F.explode("authors").alias("id")).distinct()
    links = coauthor_pairs(items).toDF("a", "b", "weight")
    return network_influence(checkpointed(authors), checkpointed(links)).withColumnRenamed("id", "author")


def coauthor_groups(items: DataFrame) -> DataFrame:
    """Connected groups of the co-authorship network: (author, component,
    size), component being the smallest name of the group.

    Each item links its authors as a star around its first name, which
    connects them exactly as all pairs would, with one edge per author."""
    authors = item_authors(items).filter(F.size("authors") > 0)
    vertices = authors.select(F.explode("authors").alias("id")).distinct()
    edges = (authors.filter(F.size("authors") > 1)
             .select(F.col("authors")[0].alias("src"), F.explode(F.slice("authors", F.lit(2), F.size("authors") - 1)).alias("dst")))
    return (connected_components(vertices, edges)
            .select(F.col("id").alias("author"), "component", "size"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def citation_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ITEMS_TABLE)


def citation_items_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat table to a new folder under the shared folder and
    return it."""
    from recordflow.session import work_dir

    out = f"{work_dir(spark, 'citation_items_flat')}/flat"
    flatten(citation_items(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def citation_item_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributes(citation_items(spark, tables_dir))


def citation_item_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_profile(citation_items(spark, tables_dir))


def invalid_citation_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_items(citation_items(spark, tables_dir))


def duplicate_citation_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_groups(citation_items(spark, tables_dir))


def citation_items_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the compacted item table to a new folder and return it; a
    second pass over its own output must leave it unchanged."""
    from recordflow.session import work_dir

    out = f"{work_dir(spark, 'citation_items_dedup')}/items"
    dedup_items(citation_items(spark, tables_dir)).write.parquet(out)
    return read_items(spark, out)


def citation_items_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the JSON lines to a text folder and return them read back."""
    from recordflow.session import work_dir

    out = f"{work_dir(spark, 'citation_items_json')}/lines"
    json_lines(citation_items(spark, tables_dir)).write.text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def journal_year_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal_year_counts(citation_items(spark, tables_dir))


def author_citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_counts(citation_items(spark, tables_dir))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_counts(citation_items(spark, tables_dir))


def coauthor_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_pairs(citation_items(spark, tables_dir))


def coauthor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_groups(citation_items(spark, tables_dir))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_influences(citation_items(spark, tables_dir))
