"""Change-feed jobs over a folder of raw tables: staging, extraction, marks,
feed health checks, quarantine and the current state of order headers."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.cdc import lsn_literal
from tidemart.functions.ordering import global_row_number
from tidemart.operators import changes, conversion
from tidemart.schemas import CUSTOMER, FEEDS, ORDER_DETAIL, ORDER_HEADER, PRODUCT
from tidemart.session import cut_lineage, scratch_path
from tidemart.sources import extract
from tidemart.sources.staging import StagingArea
from tidemart.sources.store import VersionedStore
from tidemart.sources.tables import read_feed
from tidemart.operators.control import ERROR_LOG_SCHEMA, append_error_log

FEED_NAMES = ["product_cdc", "customer_cdc", "order_header_cdc", "order_detail_cdc"]
RESUME_MARK = "000638D2D35340000000"
# Marks stored before the example extract: none yet for the two dimension feeds.
EXTRACT_MARKS = {"product_cdc": None, "customer_cdc": None,
                 "order_header_cdc": RESUME_MARK, "order_detail_cdc": RESUME_MARK}
SNAPSHOT_OLD = "2025-01-01 00:00:00"
SNAPSHOT_NEW = "2025-07-01 00:00:00"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stage a feed's landing days in a new area and read its staging table."""
    area = StagingArea(VersionedStore(spark, scratch_path(spark, f"staging-{uuid.uuid4().hex}")))
    area.replace({name: read_feed(spark, root, name)})
    return area.read(name)


def stage_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Product inserts and after-images, labelled and hashed, from their staging table."""
    return _staged(spark, root, "product_cdc").select(
        "product_id", "cdc_lsn", "cdc_seq", "cdc_op", "operation_type", "row_hash",
        "ingest_date", "name", "color", "standard_cost", "list_price", "product_subcategory_id")


def stage_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customer inserts and after-images, labelled and hashed, from their staging table."""
    return _staged(spark, root, "customer_cdc").select(
        "customer_id", "cdc_lsn", "cdc_seq", "cdc_op", "operation_type", "row_hash",
        "ingest_date", "customer_type", "territory_id", "account_number")


def stage_order_detail_changes(spark: SparkSession, root: str) -> DataFrame:
    """Order-line inserts, labelled, from their staging table."""
    return _staged(spark, root, "order_detail_cdc").select(
        "sales_order_detail_id", "sales_order_id", "cdc_lsn", "cdc_op", "operation_type",
        "ingest_date", "order_qty", "product_id", "unit_price", "unit_price_discount", "line_total")


def staged_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and kept by staging, per feed and landing day."""
    return _union([changes.staged_counts(read_feed(spark, root, s.name), s)
                   for s in (PRODUCT, CUSTOMER, ORDER_DETAIL)])


def repeated_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed more than once, per feed and landing day."""
    return _union([changes.repeated_rows(read_feed(spark, root, n), n) for n in FEED_NAMES])


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows that landed after a newer change of the same key, per feed and day."""
    return _union([changes.stale_rows(read_feed(spark, root, n), n, FEEDS[n].key) for n in FEED_NAMES])


# Key and reference columns checked for NULLs in each feed.
NULL_CHECKED = {
    "product_cdc": ["product_id"],
    "customer_cdc": ["customer_id", "territory_id"],
    "order_header_cdc": ["sales_order_id", "customer_id", "territory_id"],
    "order_detail_cdc": ["sales_order_detail_id", "sales_order_id", "product_id"],
}


def null_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the key and reference columns of each feed."""
    return _union([changes.null_counts(read_feed(spark, root, n), n, cols) for n, cols in NULL_CHECKED.items()])


def unprocessed_changes(spark: SparkSession, root: str, mark: str | None = RESUME_MARK) -> DataFrame:
    """Product changes above a mark, numbered in log order."""
    rows = changes.above_mark(read_feed(spark, root, "product_cdc"), lsn_literal(mark)).select(
        "product_id", "cdc_lsn", "cdc_seq", "cdc_op", "name", "list_price")
    numbered = global_row_number(rows, ["cdc_lsn", "cdc_seq", "cdc_op", "product_id"], "position")
    return numbered.select("position", "product_id", "cdc_lsn", "cdc_seq", "cdc_op", "name", "list_price")


def unprocessed_transactions(spark: SparkSession, root: str, mark: str | None = RESUME_MARK) -> DataFrame:
    """Transactions of all four feeds above a mark, numbered in log order, so
    that a resuming load can apply each one whole."""
    names = {"product_changes": "product_cdc", "customer_changes": "customer_cdc",
             "header_changes": "order_header_cdc", "line_changes": "order_detail_cdc"}
    found = changes.transactions({column: changes.above_mark(read_feed(spark, root, feed), lsn_literal(mark))
                                  for column, feed in names.items()})
    numbered = global_row_number(cut_lineage(found, "transactions"), ["cdc_lsn"], "position")
    return numbered.select("position", "cdc_lsn", *names, "first_landing", "last_landing", "is_split")


# Declared widths, in characters, of the silver dimensions' text columns.
TEXT_WIDTHS = {"product_cdc": {"name": 50, "product_number": 25, "color": 15},
               "customer_cdc": {"account_number": 10, "customer_type": 1}}


def conform_dimension_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cut product and customer texts to their declared widths, set the
    originals of cut rows aside, and report what each column loses."""
    base = scratch_path(spark, f"conform-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}")
    for name, widths in TEXT_WIDTHS.items():
        conformed, originals = changes.cut_to_widths(read_feed(spark, root, name), widths)
        conformed.write.parquet(f"{base}/{name}/conformed")
        originals.write.parquet(f"{base}/{name}/originals")
    return _union([changes.width_losses(read_feed(spark, root, n), n, w) for n, w in TEXT_WIDTHS.items()])


def convert_landed_texts(spark: SparkSession, texts: dict[str, DataFrame]) -> DataFrame:
    """Convert rows of the feeds that arrive as text to the feeds' declared types.

    Converted rows and rejects, with all their texts, are written per feed; returns every
    rejected row with the column that did not convert.
    """
    base = scratch_path(spark, f"converted-{uuid.uuid4().hex}")
    pages = []
    for name, rows in texts.items():
        converted, rejected = conversion.convert(rows, FEEDS[name].schema)
        converted.write.parquet(f"{base}/{name}/converted")
        rejected.write.parquet(f"{base}/{name}/rejected")
        pages.append(spark.read.schema(rejected.schema).parquet(f"{base}/{name}/rejected").select(
            F.lit(name).alias("table_name"), F.col(FEEDS[name].key).cast("long").alias("row_key"),
            "cdc_lsn", "cdc_seq", "cdc_op", "column_name", "bad_text"))
    return _union(pages)


def change_snapshot_diff(spark: SparkSession, root: str, old: str = SNAPSHOT_OLD,
                         new: str = SNAPSHOT_NEW) -> DataFrame:
    """Change rows that turn the product snapshot at ``old`` into the one at ``new``."""
    feed = read_feed(spark, root, "product_cdc")
    return changes.snapshot_diff(changes.snapshot(feed, PRODUCT, old), changes.snapshot(feed, PRODUCT, new),
                                 "product_id")


def _quarantine_paths(spark: SparkSession) -> dict[str, str]:
    run = f"quarantine-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    return {k: scratch_path(spark, run, k) for k in ("conformed", "rejected", "error_log")}


def quarantine_invalid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order-line rows failing the fact's NOT NULL rules, with the reason.

    Conformed rows and rejects are written to their own locations and the
    per-reason counts appended to an error log; the rejects are read back.
    """
    paths = _quarantine_paths(spark)
    feed = read_feed(spark, root, "order_detail_cdc")
    conformed, rejected = changes.quarantine(feed)
    conformed.write.mode("overwrite").partitionBy("ingest_date").parquet(paths["conformed"])
    rejected.write.mode("overwrite").partitionBy("ingest_date").parquet(paths["rejected"])
    written = spark.read.schema(rejected.schema).parquet(paths["rejected"])
    append_error_log(spark, error_summary(written), paths["error_log"])
    return written.select("sales_order_detail_id", "sales_order_id", "cdc_lsn", "cdc_op", "ingest_date", "reason")


def error_summary(rejected: DataFrame) -> DataFrame:
    """One error-log row per landing batch and reason with its row count."""
    return (rejected.groupBy(F.date_format("ingest_date", "yyyyMMdd").cast("int").alias("batch_id"),
                             F.col("reason").alias("error_message"))
            .agg(F.count("*").alias("row_count"))
            .select("batch_id", F.lit("silver.load_fact_sales_order").alias("process_name"),
                    F.lit("order_detail_cdc").alias("table_name"), "error_message", "row_count"))


def load_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Error-log rows for rejected order lines, one per batch and reason."""
    path = scratch_path(spark, f"error-log-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}")
    _, rejected = changes.quarantine(read_feed(spark, root, "order_detail_cdc"))
    append_error_log(spark, error_summary(rejected), path)
    return spark.read.schema(ERROR_LOG_SCHEMA).parquet(path)


def data_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """0-100 quality score of order-line inserts."""
    return changes.quality_score(read_feed(spark, root, "order_detail_cdc"),
                                 read_feed(spark, root, "product_cdc"), read_feed(spark, root, "order_header_cdc"))


HEADER_COLUMNS = [c for c in ORDER_HEADER.columns]


def order_header_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current order headers: each order's latest change, deleted orders removed."""
    state = changes.latest_state(read_feed(spark, root, "order_header_cdc"), "sales_order_id", HEADER_COLUMNS)
    return changes.live_rows(state, "sales_order_id", HEADER_COLUMNS)


def run_extract(spark: SparkSession, root: str, out_root: str,
                marks: dict[str, str | None] = EXTRACT_MARKS) -> extract.LandingArea:
    """One incremental extract of the four feeds into ``out_root``, from the marks
    stored there. ``marks`` are stored first where the area has none yet."""
    area = extract.LandingArea(spark, out_root)
    if area.extracts().isEmpty():
        for name, mark in marks.items():
            if mark is not None:
                area.finish(name, bytes.fromhex(mark), bytes.fromhex(mark))
    area.extract({n: read_feed(spark, root, n) for n in FEED_NAMES})
    return area


def landed_changes(spark: SparkSession, area: extract.LandingArea) -> DataFrame:
    """The landed rows of all four feeds, by their common columns."""
    return _union([area.read(n, FEEDS[n].schema).select(
        "table_name", "cdc_lsn", "cdc_op", F.col(FEEDS[n].key).alias("row_key"), "ingest_date", "run") for n in FEED_NAMES])


def incremental_change_extract(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed by one incremental extract, read back from the landing area."""
    return landed_changes(spark, run_extract(spark, root, scratch_path(spark, f"extract-{uuid.uuid4().hex}"))).drop("run")


def change_marks_after_extract(spark: SparkSession, root: str) -> DataFrame:
    """The marks stored by one incremental extract."""
    return run_extract(spark, root, scratch_path(spark, f"extract-{uuid.uuid4().hex}")).marks()


def extracts_with_rows(spark: SparkSession, area: extract.LandingArea) -> DataFrame:
    """Every finished extract of a run: its range, and how many of its rows readers see."""
    counts = landed_changes(spark, area).groupBy("table_name", "run").agg(F.count("*").alias("row_count"))
    return (area.extracts().where("run > 0").join(counts, ["table_name", "run"], "left")
            .select("table_name", "run", "from_lsn", "to_lsn", F.coalesce("row_count", F.lit(0)).alias("row_count")))


# DuckDB statements of the same results, over the raw tables registered as views.
NULL_KEY_COUNTS_SQL = """
SELECT 'product_cdc' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(*) AS row_count FROM product_cdc
UNION ALL SELECT 'customer_cdc', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM customer_cdc
UNION ALL SELECT 'customer_cdc', 'territory_id', count(*) FILTER (WHERE territory_id IS NULL), count(*) FROM customer_cdc
UNION ALL SELECT 'order_header_cdc', 'sales_order_id', count(*) FILTER (WHERE sales_order_id IS NULL), count(*) FROM order_header_cdc
UNION ALL SELECT 'order_header_cdc', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM order_header_cdc
UNION ALL SELECT 'order_header_cdc', 'territory_id', count(*) FILTER (WHERE territory_id IS NULL), count(*) FROM order_header_cdc
UNION ALL SELECT 'order_detail_cdc', 'sales_order_detail_id', count(*) FILTER (WHERE sales_order_detail_id IS NULL), count(*) FROM order_detail_cdc
UNION ALL SELECT 'order_detail_cdc', 'sales_order_id', count(*) FILTER (WHERE sales_order_id IS NULL), count(*) FROM order_detail_cdc
UNION ALL SELECT 'order_detail_cdc', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM order_detail_cdc
"""

STAGED_CHANGE_COUNTS_SQL = """
SELECT 'product_cdc' AS table_name, CAST(ingest_ts AS DATE) AS ingest_date, count(*) AS rows_read,
       count(*) FILTER (WHERE cdc_op IN (2, 4)) AS rows_kept FROM product_cdc GROUP BY 2
UNION ALL SELECT 'customer_cdc', CAST(ingest_ts AS DATE), count(*), count(*) FILTER (WHERE cdc_op IN (2, 4))
  FROM customer_cdc GROUP BY 2
UNION ALL SELECT 'order_detail_cdc', CAST(ingest_ts AS DATE), count(*), count(*) FILTER (WHERE cdc_op = 2)
  FROM order_detail_cdc GROUP BY 2
"""

REPEATED_CHANGE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(ingest_ts AS DATE) AS ingest_date, count(*) AS distinct_rows,
       sum(n) - count(*) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY 2 HAVING sum(n) - count(*) > 0"""
    for t in ["product_cdc", "customer_cdc", "order_header_cdc", "order_detail_cdc"])

ORDER_HEADER_UPSERT_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY cdc_lsn DESC, cdc_seq DESC, cdc_op DESC) AS rn
           FROM order_header_cdc WHERE cdc_op IN (1, 2, 4) AND sales_order_id IS NOT NULL)
SELECT sales_order_id, revision_number, order_date, due_date, ship_date, status, online_order_flag, customer_id,
       territory_id, sub_total, tax_amt, freight, total_due, cdc_lsn AS last_lsn
FROM c WHERE rn = 1 AND cdc_op <> 1
"""

DATA_QUALITY_SCORE_SQL = """
WITH r AS (SELECT DISTINCT cdc_lsn, cdc_seq, cdc_op, sales_order_detail_id, sales_order_id, order_qty, product_id,
                  unit_price, unit_price_discount, line_total FROM order_detail_cdc WHERE cdc_op = 2),
p AS (SELECT DISTINCT product_id FROM product_cdc WHERE product_id IS NOT NULL),
o AS (SELECT DISTINCT sales_order_id FROM order_header_cdc WHERE sales_order_id IS NOT NULL),
m AS (SELECT
  avg((CAST(sales_order_detail_id IS NOT NULL AS INT) + CAST(r.sales_order_id IS NOT NULL AS INT)
     + CAST(r.product_id IS NOT NULL AS INT) + CAST(order_qty IS NOT NULL AS INT) + CAST(unit_price IS NOT NULL AS INT)
     + CAST(unit_price_discount IS NOT NULL AS INT) + CAST(line_total IS NOT NULL AS INT)) / 7.0) AS completeness,
  avg(CASE WHEN coalesce(order_qty > 0 AND unit_price >= 0 AND unit_price_discount >= 0 AND unit_price_discount < 1, false)
      THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN p.product_id IS NOT NULL AND o.sales_order_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS consistency
  FROM r LEFT JOIN p ON r.product_id = p.product_id LEFT JOIN o ON r.sales_order_id = o.sales_order_id)
SELECT completeness, accuracy, consistency, (completeness + accuracy + consistency) / 3 * 100 AS score FROM m
"""

_SNAPSHOT = """(SELECT * EXCLUDE (rn) FROM (
  SELECT product_id, name, product_number, color, standard_cost, list_price, product_subcategory_id, product_model_id,
         sell_start_date, sell_end_date, discontinued_date, cdc_op,
         row_number() OVER (PARTITION BY product_id ORDER BY cdc_lsn DESC, cdc_seq DESC, cdc_op DESC) AS rn
  FROM product_cdc WHERE ingest_ts < TIMESTAMP '{ts}' AND cdc_op <> 3 AND product_id IS NOT NULL)
  WHERE rn = 1 AND cdc_op <> 1)"""
_BUSINESS = ("name, product_number, color, standard_cost, list_price, product_subcategory_id, product_model_id, "
             "sell_start_date, sell_end_date, discontinued_date")

CHANGE_SNAPSHOT_DIFF_SQL = f"""
WITH o AS {_SNAPSHOT.format(ts='2025-01-01 00:00:00')}, n AS {_SNAPSHOT.format(ts='2025-07-01 00:00:00')}
SELECT n.product_id, 2 AS cdc_op, {', '.join('n.' + c.strip() for c in _BUSINESS.split(','))}
FROM n ANTI JOIN o USING (product_id)
UNION ALL
SELECT o.product_id, 1, {', '.join('o.' + c.strip() for c in _BUSINESS.split(','))} FROM o ANTI JOIN n USING (product_id)
UNION ALL
SELECT o.product_id, 3, {', '.join('o.' + c.strip() for c in _BUSINESS.split(','))}
FROM o JOIN n USING (product_id) WHERE ({', '.join('o.' + c.strip() for c in _BUSINESS.split(','))})
  IS DISTINCT FROM ({', '.join('n.' + c.strip() for c in _BUSINESS.split(','))})
UNION ALL
SELECT n.product_id, 4, {', '.join('n.' + c.strip() for c in _BUSINESS.split(','))}
FROM o JOIN n USING (product_id) WHERE ({', '.join('o.' + c.strip() for c in _BUSINESS.split(','))})
  IS DISTINCT FROM ({', '.join('n.' + c.strip() for c in _BUSINESS.split(','))})
"""

CONFORM_DIMENSION_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {w} AS width, count(*) FILTER (WHERE length({c}) > {w}) AS rows_cut,
       max(length({c})) AS longest, count(DISTINCT {c}) AS values_before, count(DISTINCT left({c}, {w})) AS values_after
FROM {t}""" for t, widths in TEXT_WIDTHS.items() for c, w in widths.items())

UNPROCESSED_TRANSACTIONS_SQL = f"""
WITH r AS ({" UNION ALL ".join(f"SELECT cdc_lsn, '{t}' AS feed, CAST(ingest_ts AS DATE) AS day FROM (SELECT DISTINCT * FROM {t})" for t in FEED_NAMES)})
SELECT row_number() OVER (ORDER BY cdc_lsn) AS position, cdc_lsn,
       count(*) FILTER (WHERE feed = 'product_cdc') AS product_changes,
       count(*) FILTER (WHERE feed = 'customer_cdc') AS customer_changes,
       count(*) FILTER (WHERE feed = 'order_header_cdc') AS header_changes,
       count(*) FILTER (WHERE feed = 'order_detail_cdc') AS line_changes,
       min(day) AS first_landing, max(day) AS last_landing, min(day) <> max(day) AS is_split
FROM r WHERE cdc_lsn > unhex('{RESUME_MARK}') GROUP BY cdc_lsn
"""
