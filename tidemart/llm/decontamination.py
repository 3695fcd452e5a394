"""Find benchmark questions in documents, also when their numbers or names changed.

Numbers, units and names become typed placeholders, so that a re-parameterised
question keeps its template. Windows of the templates join by hash, and a match
counts only if each value of the question stands for one value of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.tables import SPACE, read_table
from tidemart.session import cut_lineage

#: Words in a window; a shorter item is one window.
WINDOW = 8
#: Share of an item's template words that must stand in place in a document.
LEAST_COVERAGE = 0.6
#: Most rows of a join's smaller side that are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000
#: Units of measure, replaced where they follow a number.
UNITS = "mm|cm|m|km|mg|g|kg|ml|l|s|min|h|hours?|minutes?|seconds?|days?|metres?|meters?|miles?|dollars?|euros?|percent"
PUNCTUATION = ".,;:!?\"'()[]{}"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, PUNCTUATION, ""), SPACE), lambda w: w != "")


def raw_words(text: Column) -> Column:
    """The words of a text without punctuation, one for each template word."""
    return _words(F.coalesce(text, F.lit("")))


def template_words(text: Column) -> Column:
    """The words of a text in lower case, with typed placeholders.

    A capitalised word inside a sentence becomes ``<c>``, a word with a digit
    ``<n>`` and a unit of measure after it ``<u>``.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[\p{L},;] )\p{Lu}[^\s.,;:!?]*", "<c>")
    numbered = F.regexp_replace(text, r"(?<!\S)[^\s\d]*\d\S*", "<n>")
    numbered = F.regexp_replace(numbered, rf"(?<=<n> )(?:{UNITS})(?![\p{{L}}\d])", "<u>")
    return _words(F.lower(F.when(text.rlike(r"\d"), numbered).otherwise(text)))


def _windows(words: Column, length: Column) -> Column:
    """Position and hash of every window of ``length`` words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice(words, i + 1, length)).alias("hash"))))


def _hinted(small: DataFrame) -> DataFrame:
    """``small`` marked for broadcast if its counted rows allow it."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``position`` (word of the document where the
    item's template begins), ``coverage`` (share of the item's template words in
    place there) and ``changed`` (whether a number, name or unit differs). A
    match needs ``least_coverage``, and each value of the item must stand for one
    value of the document throughout. Windows made mostly of placeholders say nothing
    and are skipped.

    Rows without id or text match nothing; repeated documents and items are
    reported once, at their best position. Empty tables give no rows.
    """
    items = cut_lineage(benchmark.where("item_id is not null and text is not null").select(
        "item_id", template_words(F.col("text")).alias("item_words"), raw_words(F.col("text")).alias("item_raw"))
        .where(F.size("item_words") > 0), "items")
    own_words = lambda at: F.size(F.filter(F.slice("item_words", at + 1, WINDOW), lambda w: ~w.startswith("<")))
    length = F.least(F.lit(WINDOW), F.size("item_words"))
    lengths = [r[0] for r in items.select(length).distinct().collect()]  # at most WINDOW of them
    item_windows = (items.select("item_id", "item_words", F.explode(_windows(F.col("item_words"), length)).alias("w"))
                    .where(2 * own_words(F.col("w.at")) >= F.least(F.lit(WINDOW), F.size("item_words")))
                    .select("item_id", F.col("w.at").alias("item_at"), F.col("w.hash").alias("hash")))

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    every = lambda words: F.flatten(F.array_compact(F.array(*[_windows(words, F.lit(n)) for n in lengths or [WINDOW]])))
    windows = texts.select("doc_id", F.transform(F.array(template_words(F.col("text"))), every)[0].alias("windows"))
    hits = (windows.select("doc_id", F.explode("windows").alias("w")).select("doc_id", "w.at", "w.hash")
            .join(_hinted(item_windows), "hash")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("position")).distinct())
    hits = cut_lineage(hits.where("position >= 0"), "hits")

    found = (texts.join(_hinted(hits), "doc_id")
             .select("doc_id", "item_id", "position", template_words(F.col("text")).alias("words"),
                     raw_words(F.col("text")).alias("raw"))
             .join(_hinted(items), "item_id"))
    place = lambda words: F.slice(words, F.col("position") + 1, F.size("item_words"))
    same = F.zip_with("item_words", place("words"), lambda a, b: a.eqNullSafe(b))
    values = F.zip_with("item_raw", place("raw"), lambda a, b: F.struct(a.alias("item"), b.alias("doc")))
    slots = F.array_distinct(F.filter(
        F.zip_with("item_words", values, lambda w, v: F.when(w.startswith("<"), v)),
        lambda v: v.isNotNull() & v["doc"].isNotNull()))
    compared = found.select(
        "doc_id", "item_id", "position",
        (F.size(F.filter(same, lambda x: x)) / F.size("item_words")).alias("coverage"), slots.alias("slots"))
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.item")))
    leaks = compared.where((F.col("coverage") >= least_coverage) & consistent).withColumn(
        "changed", F.exists("slots", lambda v: v["item"] != v["doc"]))
    best = F.max_by(F.struct("position", "coverage", "changed"), F.struct("coverage", -F.col("position")))
    return leaks.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item. Rows without id stay."""
    return docs.join(_hinted(find_leaks(docs, benchmark).select("doc_id").distinct()), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
