"""Checks that set two sources of the same facts against each other: order
totals against loaded lines, and job runs against the audit log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.health import run_states


def order_total_mismatches(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders whose header total and loaded lines differ, from either side.

    A missing side is NULL and differs from every amount, 0 included.
    """
    lines = (fact.groupBy("sales_order_id")
             .agg(F.sum("line_total").cast("decimal(29,4)").alias("lines_total"), F.count("*").alias("line_count")))
    both = orders.select("sales_order_id", "sub_total").join(lines, "sales_order_id", "full")
    zero = F.lit(0).cast("decimal(19,4)")
    return (both.where(~F.col("sub_total").eqNullSafe(F.col("lines_total")))
            .select("sales_order_id", "sub_total", "lines_total",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    (F.coalesce("lines_total", zero) - F.coalesce("sub_total", zero))
                    .cast("decimal(29,4)").alias("difference")))


def batch_run_reconciliation(runs: DataFrame, run_batches: DataFrame, audit: DataFrame) -> DataFrame:
    """Per landing batch, the runs that were given it next to its audit rows.

    ``agrees`` is false where a run succeeded but nothing was logged, or rows
    were logged without a successful run.
    """
    given = run_batches.where(F.col("batch_id").isNotNull()).select("batch_id", "run_id").distinct()
    states = run_states(runs).select("run_id", "status", "run_start", F.lit(True).alias("known"))
    latest = F.when(F.col("known"), F.struct("run_start", "run_id"))
    per_batch = (given.join(states, "run_id", "left").groupBy("batch_id")
                 .agg(F.count("run_id").alias("runs"),
                      F.count_if(F.col("status") == "Succeeded").alias("succeeded"),
                      F.count_if(F.col("status") == "Failed").alias("failed"),
                      F.max_by("status", latest).alias("last_status")))
    sums = ["rows_inserted", "rows_updated", "rows_closed"]
    logged = (audit.groupBy(F.col("batch_id").cast("bigint").alias("batch_id"))
              .agg(F.count("*").alias("audit_rows"), *[F.sum(c).alias(c) for c in sums]))
    counts = ["runs", "succeeded", "failed", "audit_rows", *sums]
    return (per_batch.join(logged, "batch_id", "full").fillna(0, counts)
            .select("batch_id", "runs", "succeeded", "failed", "last_status", "audit_rows", *sums,
                    ((F.col("succeeded") > 0) == (F.col("audit_rows") > 0)).alias("agrees")))


MISSING, EXTRA, DIFFERENT = "missing", "extra", "different"


def compare_states(source: DataFrame, stored: DataFrame, key: str, name: str) -> DataFrame:
    """Every way in which a stored table departs from its source: one row per key and
    column, with both values as text.

    A key that only the source has is ``missing``, one that only the table has is
    ``extra``; both give a row for each column. NULL equals NULL.
    """
    columns = [c for c in stored.columns if c != key]
    s = source.select(F.col(key).alias("row_key"), F.struct(*columns).alias("s"))
    t = stored.select(F.col(key).alias("row_key"), F.struct(*columns).alias("t"))
    kind = F.when(F.col("t").isNull(), MISSING).when(F.col("s").isNull(), EXTRA).otherwise(DIFFERENT)
    values = [F.struct(F.lit(c).alias("column_name"), F.col("s")[c].cast("string").alias("source_value"),
                       F.col("t")[c].cast("string").alias("stored_value"),
                       F.col("s")[c].eqNullSafe(F.col("t")[c]).alias("same")) for c in columns]
    return (s.join(t, "row_key", "full").select("row_key", kind.alias("finding"), F.inline(F.array(*values)))
            .where((F.col("finding") != DIFFERENT) | ~F.col("same"))
            .select(F.lit(name).alias("table_name"), "row_key", "column_name", "finding", "source_value", "stored_value"))


def summarise_findings(findings: DataFrame, stored: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table and column: keys in both states, those that differ, and the keys that only
    one side has. ``stored`` gives each table's rows and key, so columns without findings
    appear too, and matched keys are the table's rows less the extra ones."""
    spark = findings.sparkSession
    columns = spark.createDataFrame([(n, c) for n, (rows, key) in stored.items() for c in rows.columns if c != key],
                                    "table_name string, column_name string")
    sizes = reduce(DataFrame.unionByName, [rows.agg(F.count("*").alias("size")).withColumn("table_name", F.lit(n))
                                           for n, (rows, _) in stored.items()])
    kinds = {"rows_different": DIFFERENT, "rows_missing": MISSING, "rows_extra": EXTRA}
    counted = findings.groupBy("table_name", "column_name").agg(
        *[F.count_if(F.col("finding") == kind).alias(c) for c, kind in kinds.items()])
    return (columns.join(counted, ["table_name", "column_name"], "left").fillna(0, list(kinds))
            .join(sizes, "table_name")
            .select("table_name", "column_name", (F.col("size") - F.col("rows_extra")).alias("rows_matched"), *kinds))
