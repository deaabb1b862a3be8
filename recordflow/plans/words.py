"""Word statistics over the item table.

Two word forms are used.  *Space tokens* split a text on single U+0020
spaces and keep everything else (case, punctuation, empty words), as the
yearly title word count always has.  *Normalized words* fold case, split on
runs of Unicode white space and strip surrounding punctuation.

Counting is always an exploded word column grouped by its value: partial
aggregation combines frequent words on every partition before the shuffle,
so a word used by a large share of titles does not overload one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.items import number_of, text_of
from recordflow.functions.text import normalized_words, space_tokens, word_run_count
from recordflow.operators.ranking import top_k
from recordflow.sources.tables import read_table

ITEMS_TABLE = "citation_items"
DEFAULT_YEAR = 2020
REPORT_FORMAT = "Word: %s - Count: %d"


def year_title_words(items: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every item with ``_of_year`` (its publishedYear ``N`` text equals the
    year's decimal text; an ``S`` or absent year never matches) and
    ``words``, the space tokens of its title (null without a title)."""
    of_year = F.coalesce(number_of("item", "publishedYear") == F.lit(str(year)), F.lit(False))
    return items.select("citation_code", of_year.alias("_of_year"),
                        space_tokens(text_of("item", "title")).alias("words"))


def count_words(words: DataFrame, column: str = "word") -> DataFrame:
    """Occurrences of each distinct value of ``column``: (word, n)."""
    return words.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def title_word_counts(items: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Occurrences of each space token in the titles of one year's items."""
    words = (year_title_words(items, year).filter(F.col("_of_year"))
             .select(F.explode("words").alias("word")))
    return count_words(words)


def report_lines(counts: DataFrame) -> DataFrame:
    """``Word: <word> - Count: <n>`` for each counted word."""
    return counts.select(F.format_string(REPORT_FORMAT, F.col("word"), F.col("n")).alias("line"))


@dataclass
class WordCountReport:
    items_read: int
    items_of_year: int
    tokens: int
    distinct_words: int


def title_word_count_job(items: DataFrame, out_dir: str, year: int = DEFAULT_YEAR) -> WordCountReport:
    """The yearly title word count as a job.

    Writes the counts as a Parquet table (``out_dir``/counts) and one
    report line per word as a text folder (``out_dir``/report), and
    returns the stage counts.  The items are read once: the stage counts
    are observed while the counts are written, and the report lines are
    made from the written counts.  When no word reaches the aggregation,
    adaptive execution may prune the observed branch; the item counts then
    come from one direct aggregate instead.
    """
    read_obs, year_obs, token_obs = Observation("items"), Observation("of_year"), Observation("tokens")
    all_items = year_title_words(items.observe(read_obs, F.count(F.lit(1)).alias("n")), year)
    of_year = all_items.filter(F.col("_of_year")).observe(year_obs, F.count(F.lit(1)).alias("n"))
    words = of_year.select(F.explode("words").alias("word")).observe(token_obs, F.count(F.lit(1)).alias("n"))
    count_words(words).write.parquet(f"{out_dir}/counts")
    counts = items.sparkSession.read.parquet(f"{out_dir}/counts")
    report_lines(counts).write.text(f"{out_dir}/report")
    summary = counts.agg(F.count(F.lit(1)).alias("d"), F.sum("n").alias("t")).first()
    if summary["d"] == 0:
        direct = year_title_words(items, year).agg(
            F.count(F.lit(1)).alias("a"), F.count(F.when(F.col("_of_year"), 1)).alias("b")).first()
        return WordCountReport(direct["a"], direct["b"], 0, 0)
    return WordCountReport(read_obs.get["n"], year_obs.get["n"], token_obs.get["n"], summary["d"])


def title_word_counts_by_year(items: DataFrame) -> DataFrame:
    """Space-token counts per (year, word) for every publication year."""
    year = number_of("item", "publishedYear")
    words = (items.select(year.alias("year"), space_tokens(text_of("item", "title")).alias("words"))
             .filter(F.col("year").isNotNull())
             .select("year", F.explode("words").alias("word")))
    return words.groupBy("year", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words_by_year(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty title words of each year."""
    counts = title_word_counts_by_year(items).filter(F.col("word") != "")
    return (top_k(counts, ["year"], [F.col("n").desc(), F.col("word").asc()], k)
            .select("year", "rank", "word", "n"))


def normalized_title_words(items: DataFrame) -> DataFrame:
    """Items with ``words``, the normalized words of their title."""
    return items.select("citation_code", "item", normalized_words(text_of("item", "title")).alias("words"))


def of_year(items: DataFrame, year: int) -> DataFrame:
    return items.filter(number_of("item", "publishedYear") == F.lit(str(year)))


def normalized_word_counts(items: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Occurrences of each normalized title word among one year's items."""
    words = normalized_title_words(of_year(items, year)).select(F.explode("words").alias("word"))
    return count_words(words)


def word_document_frequency(items: DataFrame) -> DataFrame:
    """Per normalized title word: items using it and total occurrences.

    Words are first counted per item, so the second aggregation sees one
    row per (item, word)."""
    per_item = (normalized_title_words(items)
                .select("citation_code", F.explode("words").alias("word"))
                .groupBy("citation_code", "word").agg(F.count(F.lit(1)).alias("k")))
    return per_item.groupBy("word").agg(F.count(F.lit(1)).alias("n_items"),
                                        F.sum("k").cast("bigint").alias("n_tokens"))


def bigram_counts(items: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Occurrences of each pair of consecutive normalized words within the
    titles of one year's items."""
    words = normalized_title_words(of_year(items, year)).select("words")
    pairs = F.arrays_zip(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))).alias("first"),
                         F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("second"))
    exploded = words.filter(F.size("words") >= 2).select(F.inline(pairs))
    return exploded.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def emerging_words(items: DataFrame, year: int = DEFAULT_YEAR, min_count: int = 5) -> DataFrame:
    """Normalized title words used at least ``min_count`` times in ``year``,
    with their count in the year before and the growth ratio
    (n_cur + 1) / (n_prev + 1).  Both years are counted in one pass."""
    year_text = number_of("item", "publishedYear")
    both = items.filter(year_text.isin(str(year), str(year - 1)))
    words = both.select((year_text == F.lit(str(year))).alias("cur"),
                        F.explode(normalized_words(text_of("item", "title"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.when(F.col("cur"), 1)).alias("n_cur"),
                                       F.count(F.when(~F.col("cur"), 1)).alias("n_prev"))
    return (counts.filter(F.col("n_cur") >= min_count)
            .select("word", "n_prev", "n_cur",
                    ((F.col("n_cur") + 1).cast("double") / (F.col("n_prev") + 1).cast("double")).alias("growth")))


def abstract_word_counts(items: DataFrame) -> DataFrame:
    """Occurrences of each space token of the abstracts of all items."""
    words = items.select(F.explode(space_tokens(text_of("item", "abstract"))).alias("word"))
    return count_words(words)


def journal_top_words(items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent normalized title words of each journal."""
    journal = text_of("item", "journal")
    words = (items.select(journal.alias("journal"), normalized_words(text_of("item", "title")).alias("words"))
             .filter(F.col("journal").isNotNull())
             .select("journal", F.explode("words").alias("word")))
    counts = words.groupBy("journal", "word").agg(F.count(F.lit(1)).alias("n"))
    return (top_k(counts, ["journal"], [F.col("n").desc(), F.col("word").asc()], k)
            .select("journal", "rank", "word", "n"))


def tfidf_keywords(items: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` title words of each item with the highest tf * idf, where
    tf = occurrences / words in the title and idf = ln(D / df), D being the
    items with words and df the items using the word."""
    words = normalized_title_words(items).filter(F.size("words") > 0).select("citation_code", "words")
    per_item = (words.select("citation_code", F.size("words").alias("m"), F.explode("words").alias("word"))
                .groupBy("citation_code", "word").agg(F.count(F.lit(1)).alias("c"), F.first("m").alias("m")))
    doc_freq = per_item.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = words.count()
    scored = (per_item.join(doc_freq, "word")
              .withColumn("score", (F.col("c") / F.col("m")) * F.log(F.lit(float(n_docs)) / F.col("df"))))
    return (top_k(scored, ["citation_code"], [F.col("score").desc(), F.col("word").asc()], k)
            .select("citation_code", "rank", "word", "score"))


def approx_distinct_words_by_year(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per publication year, a HyperLogLog estimate of its distinct title
    space tokens (relative standard deviation ``rsd``)."""
    year = number_of("item", "publishedYear")
    words = (items.select(year.alias("year"), F.explode(space_tokens(text_of("item", "title"))).alias("word"))
             .filter(F.col("year").isNotNull()))
    return (words.groupBy("year")
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct")))


def frequent_words(items: DataFrame, year: int = DEFAULT_YEAR, share: float = 0.001) -> DataFrame:
    """The title words of one year making up at least ``share`` of all its
    words, with their counts (exact, which meets any error bound).

    The total comes from one small aggregate; the counts from the usual
    partially aggregated word count."""
    counts = title_word_counts(items, year)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.filter(F.col("n") >= F.lit(share * total))
            .select("word", F.col("n").cast("double").alias("approx_n")))


def abstract_length_stats(items: DataFrame) -> DataFrame:
    """Per journal (null for items without one): items, items with an
    abstract, and the mean and largest abstract word counts."""
    words = word_run_count(text_of("item", "abstract"))
    return (items.select(text_of("item", "journal").alias("journal"), words.alias("w"))
            .groupBy("journal")
            .agg(F.count(F.lit(1)).alias("n_items"), F.count("w").alias("n_with_abstract"),
                 F.avg("w").alias("avg_words"), F.max("w").cast("int").alias("max_words")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def citation_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ITEMS_TABLE)


def title_word_count(spark: SparkSession, tables_dir: str, *, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run the yearly count as a job (counts table, report lines and stage
    counts under the shared folder) and return the counts."""
    from recordflow.session import work_dir

    out = work_dir(spark, "title_word_count")
    title_word_count_job(citation_items(spark, tables_dir), out, year)
    return spark.read.parquet(f"{out}/counts")


def title_word_report_lines(spark: SparkSession, tables_dir: str, *, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the report lines of the default year to a text folder under
    the shared folder; return the lines."""
    from recordflow.session import work_dir

    out = work_dir(spark, "title_word_report")
    title_word_count_job(citation_items(spark, tables_dir), out, year)
    return report_lines(spark.read.parquet(f"{out}/counts"))


def title_word_count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_word_counts_by_year(citation_items(spark, tables_dir))


def top_title_words_by_year(spark: SparkSession, tables_dir: str, *, k: int = 10) -> DataFrame:
    return top_words_by_year(citation_items(spark, tables_dir), k)


def normalized_title_word_count(spark: SparkSession, tables_dir: str, *, year: int = DEFAULT_YEAR) -> DataFrame:
    return normalized_word_counts(citation_items(spark, tables_dir), year)


def title_word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_document_frequency(citation_items(spark, tables_dir))


def title_bigram_counts(spark: SparkSession, tables_dir: str, *, year: int = DEFAULT_YEAR) -> DataFrame:
    return bigram_counts(citation_items(spark, tables_dir), year)


def emerging_title_words(spark: SparkSession, tables_dir: str, *, year: int = DEFAULT_YEAR,
                         min_count: int = 5) -> DataFrame:
    return emerging_words(citation_items(spark, tables_dir), year, min_count)


def abstract_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abstract_word_counts(citation_items(spark, tables_dir))


def journal_top_title_words(spark: SparkSession, tables_dir: str, *, k: int = 5) -> DataFrame:
    return journal_top_words(citation_items(spark, tables_dir), k)


def citation_tfidf_keywords(spark: SparkSession, tables_dir: str, *, k: int = 3) -> DataFrame:
    return tfidf_keywords(citation_items(spark, tables_dir), k)


def approx_distinct_title_words_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words_by_year(citation_items(spark, tables_dir))


def approx_frequent_title_words(spark: SparkSession, tables_dir: str, *, year: int = DEFAULT_YEAR,
                                share: float = 0.001) -> DataFrame:
    return frequent_words(citation_items(spark, tables_dir), year, share)


def abstract_length_stats_by_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abstract_length_stats(citation_items(spark, tables_dir))
