"""Staging and checks of change feeds: labels, row hashes, lineage, counts,
repeats, late rows, NULL keys, quality scores, quarantine, snapshot diffs and
the current state of a keyed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.cdc import (
    OP_DELETE,
    OP_INSERT,
    OP_UPDATE_AFTER,
    OP_UPDATE_BEFORE,
    change_order,
    lsn_above,
    operation_label,
    row_hash,
)
from tidemart.schemas import TableSpec


def add_lineage(df: DataFrame, processing_ts=None) -> DataFrame:
    """Processing time and the source file of each row."""
    ts = F.localtimestamp() if processing_ts is None else F.lit(processing_ts).cast("timestamp_ntz")
    return df.withColumn("processing_ts", ts).withColumn("source_file", F.col("_metadata.file_path"))


def stage_changes(feed: DataFrame, spec: TableSpec, ops: tuple[int, ...] | None = None) -> DataFrame:
    """Keep the operations staging passes on, label them and, for
    dimensions, add the hash of the tracked columns. Repeated rows stay."""
    keep = spec.stage_ops if ops is None else ops
    staged = feed.where(F.col("cdc_op").isin(*keep)).withColumn("operation_type", operation_label("cdc_op"))
    if spec.hashed:
        staged = staged.withColumn("row_hash", row_hash(spec.hashed))
    return staged


def staged_counts(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows read and rows staging keeps, per landing day."""
    kept = F.col("cdc_op").isin(*spec.stage_ops)
    return (feed.groupBy("ingest_date")
            .agg(F.count("*").alias("rows_read"), F.count_if(F.coalesce(kept, F.lit(False))).alias("rows_kept"))
            .select(F.lit(spec.name).alias("table_name"), "ingest_date", "rows_read", "rows_kept"))


def repeated_rows(feed: DataFrame, name: str) -> DataFrame:
    """Per landing day holding repeats: distinct rows and repeated rows.

    Rows are grouped on every column, NULL equal to NULL; the per-row
    counts are partial aggregates, so a row repeated many times is cheap.
    """
    per_row = feed.groupBy(*feed.columns).agg(F.count("*").alias("_n"))
    return (per_row.groupBy("ingest_date")
            .agg(F.count("*").alias("distinct_rows"), (F.sum("_n") - F.count("*")).alias("repeated_rows"))
            .where(F.col("repeated_rows") > 0)
            .select(F.lit(name).alias("table_name"), "ingest_date", "distinct_rows", "repeated_rows"))


def stale_rows(feed: DataFrame, name: str, key: str) -> DataFrame:
    """Per landing day: rows that landed after a greater log position of the
    same key had landed on an earlier day, and their distinct keys."""
    from pyspark.sql import Window

    per_day = feed.where(F.col(key).isNotNull()).groupBy(key, "ingest_date").agg(F.max("cdc_lsn").alias("_day_max"))
    earlier = Window.partitionBy(key).orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_day.select(key, "ingest_date", F.max("_day_max").over(earlier).alias("_seen_max"))
    flagged = (feed.where(F.col(key).isNotNull()).join(seen, [key, "ingest_date"])
               .where(F.col("cdc_lsn") < F.col("_seen_max")))
    return (flagged.groupBy("ingest_date")
            .agg(F.count("*").alias("stale_rows"), F.count_distinct(key).alias("stale_keys"))
            .select(F.lit(name).alias("table_name"), "ingest_date", "stale_rows", "stale_keys"))


def null_counts(feed: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """NULLs per checked column, in one pass, next to the row count."""
    wide = feed.agg(F.count("*").alias("row_count"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot(["row_count"], columns, "column_name", "null_count")
    return long.select(F.lit(name).alias("table_name"), "column_name",
                       F.col("null_count").cast("bigint"), F.col("row_count").cast("bigint"))


def above_mark(feed: DataFrame, mark: Column) -> DataFrame:
    """Rows strictly above a log-position mark (a NULL mark keeps all)."""
    return feed.where(lsn_above(F.col("cdc_lsn"), mark))


def snapshot(feed: DataFrame, spec: TableSpec, before) -> DataFrame:
    """The table as of ``before``: each key's last change landed before
    then (op 3 ignored), unless that change is a delete."""
    image = F.struct(*[F.col(c) for c in spec.columns], "cdc_op")
    last = (feed.where((F.col("ingest_ts") < F.lit(before).cast("timestamp_ntz"))
                       & (F.col("cdc_op") != OP_UPDATE_BEFORE) & F.col(spec.key).isNotNull())
            .groupBy(spec.key).agg(F.max_by(image, change_order()).alias("s")))
    return last.where(F.col("s")["cdc_op"] != OP_DELETE).select(*[F.col("s")[c].alias(c) for c in spec.columns])


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Insert, delete and before/after update rows that turn ``old`` into
    ``new``; NULL equals NULL and text compares exactly."""
    cols = [c for c in old.columns if c != key]
    o = old.select(key, F.struct(*cols).alias("o"))
    n = new.select(key, F.struct(*cols).alias("n"))
    both = o.join(n, key, "full")
    rows = F.when(F.col("o").isNull(), F.array(F.struct(F.lit(OP_INSERT).alias("cdc_op"), F.col("n").alias("img")))) \
        .when(F.col("n").isNull(), F.array(F.struct(F.lit(OP_DELETE).alias("cdc_op"), F.col("o").alias("img")))) \
        .when(~F.col("o").eqNullSafe(F.col("n")),
              F.array(F.struct(F.lit(OP_UPDATE_BEFORE).alias("cdc_op"), F.col("o").alias("img")),
                      F.struct(F.lit(OP_UPDATE_AFTER).alias("cdc_op"), F.col("n").alias("img"))))
    return (both.select(key, F.explode(rows).alias("r"))
            .select(key, F.col("r")["cdc_op"].alias("cdc_op"), *[F.col("r")["img"][c].alias(c) for c in cols]))


# Columns the silver fact requires, in the order a reject names the first missing one.
FACT_REQUIRED = ["sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "unit_price",
                 "unit_price_discount", "line_total"]


def reject_reason(required: list[str] = FACT_REQUIRED) -> Column:
    """'NULL <column>' for the first required column that is NULL."""
    expr = None
    for c in required:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(f"NULL {c}")) if expr is None else expr.when(cond, F.lit(f"NULL {c}"))
    return expr


def quarantine(feed: DataFrame, required: list[str] = FACT_REQUIRED) -> tuple[DataFrame, DataFrame]:
    """(conformed rows, rejected rows with ``reason``)."""
    flagged = feed.withColumn("reason", reject_reason(required))
    return flagged.where(F.col("reason").isNull()).drop("reason"), flagged.where(F.col("reason").isNotNull())


def quality_score(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Completeness, accuracy and consistency of distinct order-line inserts,
    and their mean as a 0-100 score."""
    rows = lines.where(F.col("cdc_op") == OP_INSERT).drop("ingest_ts", "ingest_date").distinct()
    known_products = products.where(F.col("product_id").isNotNull()).select("product_id").distinct() \
        .withColumn("_p", F.lit(True))
    known_orders = orders.where(F.col("sales_order_id").isNotNull()).select("sales_order_id").distinct() \
        .withColumn("_o", F.lit(True))
    checked = rows.join(known_products, "product_id", "left").join(known_orders, "sales_order_id", "left")
    filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in FACT_REQUIRED])
    accurate = F.coalesce((F.col("order_qty") > 0) & (F.col("unit_price") >= 0)
                          & (F.col("unit_price_discount") >= 0) & (F.col("unit_price_discount") < 1), F.lit(False))
    consistent = F.col("_p").isNotNull() & F.col("_o").isNotNull()
    agg = checked.agg(F.sum(filled).alias("_filled"), F.count("*").alias("_n"),
                      F.count_if(accurate).alias("_acc"), F.count_if(consistent).alias("_con"))
    completeness = F.try_divide(F.col("_filled").cast("double"), F.col("_n") * len(FACT_REQUIRED))
    accuracy = F.try_divide(F.col("_acc").cast("double"), F.col("_n"))
    consistency = F.try_divide(F.col("_con").cast("double"), F.col("_n"))
    return agg.select(completeness.alias("completeness"), accuracy.alias("accuracy"),
                      consistency.alias("consistency"),
                      ((completeness + accuracy + consistency) / 3 * 100).alias("score"))


def latest_state(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each key's last change by (lsn, seq, op), op 3 ignored, as
    (key, ``img``, ``last_lsn``, ``deleted``). Deleted keys stay as
    tombstones so that an older change landing late cannot revive them."""
    image = F.struct(*[F.col(c) for c in columns], "cdc_lsn", "cdc_seq", "cdc_op")
    last = (changes.where(F.col("cdc_op").isin(OP_DELETE, OP_INSERT, OP_UPDATE_AFTER) & F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by(image, change_order()).alias("img")))
    return last.select(key, "img", F.col("img")["cdc_lsn"].alias("last_lsn"),
                       (F.col("img")["cdc_op"] == OP_DELETE).alias("deleted"))


def upsert_state(state: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Apply one batch of changes to a stored latest-state table (with its
    tombstones): per key the greater of the stored and the new last change."""
    incoming = latest_state(changes, key, columns)
    both = state.unionByName(incoming)
    order = F.struct(F.col("img")["cdc_lsn"], F.col("img")["cdc_seq"], F.col("img")["cdc_op"])
    best = both.groupBy(key).agg(F.max_by(F.struct("img", "last_lsn", "deleted"), order).alias("b"))
    return best.select(key, "b.img", "b.last_lsn", "b.deleted")


def live_rows(state: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The current table: live keys with their image's columns and ``last_lsn``."""
    return (state.where(~F.col("deleted"))
            .select(*[F.col("img")[c].alias(c) for c in columns], "last_lsn"))


def cut_to_widths(feed: DataFrame, widths: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """(rows with each listed text cut to its width in characters, the
    originals of the rows that lost text)."""
    cut = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > w, F.lit(False)) for c, w in widths.items()])
    return feed.withColumns({c: F.substring(c, 1, w) for c, w in widths.items()}), feed.where(cut)


def width_losses(feed: DataFrame, name: str, widths: dict[str, int]) -> DataFrame:
    """Per listed column: rows cut, the longest text, and distinct texts before
    and after cutting. Equal texts are counted once before any is compared."""
    declared = feed.sparkSession.createDataFrame(list(widths.items()), "column_name string, width int")
    texts = (feed.select(*widths).unpivot([], list(widths), "column_name", "text")
             .groupBy("column_name", "text").agg(F.count("*").alias("n")))
    long = F.length("text") > F.col("width")
    return (F.broadcast(declared).join(texts, "column_name", "left").groupBy("column_name", "width")
            .agg(F.coalesce(F.sum(F.when(long, F.col("n"))), F.lit(0)).alias("rows_cut"),
                 F.max(F.length("text")).alias("longest"),
                 F.count("text").alias("values_before"),
                 F.count_distinct(F.expr("left(text, width)")).alias("values_after"))
            .select(F.lit(name).alias("table_name"), "column_name", "width", "rows_cut", "longest",
                    "values_before", "values_after"))


def transactions(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per log position: distinct rows in each feed (a column named
    after the feed's key in ``feeds``) and the first and last landing day."""
    counted = []
    for name, feed in feeds.items():
        counts = [(F.count("*") if n == name else F.lit(0).cast("bigint")).alias(n) for n in feeds]
        counted.append(feed.distinct().groupBy("cdc_lsn").agg(
            *counts, F.min("ingest_date").alias("first_landing"), F.max("ingest_date").alias("last_landing")))
    return (reduce(DataFrame.unionByName, counted).groupBy("cdc_lsn")
            .agg(*[F.sum(n).alias(n) for n in feeds], F.min("first_landing").alias("first_landing"),
                 F.max("last_landing").alias("last_landing"))
            .withColumn("is_split", F.col("first_landing") != F.col("last_landing")))
