"""Whole-table orderings without a single-partition window.

Numbering rows from 1, running totals and dense ranks over a whole table
would normally need ``Window.orderBy`` with no partition, which sends every
row to one task. Here rows are first split into value-range buckets whose
bounds come from approximate quantiles (a small sample-based job, like
Spark's own range partitioner). The window runs per bucket, each bucket's
total is a tiny aggregate (one row per bucket), and bucket offsets are added
back through a broadcast of that bounded table.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


def _order_number(df: DataFrame, col: str) -> Column:
    """A double that never decreases as ``col`` increases (ties allowed)."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.StringType):
        # Strings compare by UTF-8 bytes; the first six bytes as a number keep that order.
        head = F.substring(F.concat(F.hex(F.encode(c, "UTF-8")), F.lit("0" * 12)), 1, 12)
        value = F.conv(head, 16, 10).cast("double")
    elif isinstance(dtype, T.BinaryType):
        # Binaries compare as unsigned bytes; so do their first six bytes as a number.
        head = F.substring(F.concat(F.hex(c), F.lit("0" * 12)), 1, 12)
        value = F.conv(head, 16, 10).cast("double")
    elif isinstance(dtype, (T.DateType,)):
        value = F.unix_date(c).cast("double")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        value = F.unix_micros(c.cast("timestamp")).cast("double")
    else:
        value = c.cast("double")
    return F.coalesce(value, F.lit(-1.0e308))


def with_range_bucket(df: DataFrame, col: str, descending: bool = False,
                      buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: bucket numbers that follow the order of ``col``."""
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = _order_number(df, col)
    if descending:
        key = -key
    keyed = df.withColumn("_order_key", key)
    if n <= 1:
        return keyed.withColumn(BUCKET, F.lit(0.0)).drop("_order_key")
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(keyed.approxQuantile("_order_key", probs, 0.001)))
    if not bounds:  # an empty table
        return keyed.withColumn(BUCKET, F.lit(0.0)).drop("_order_key")
    splits = [float("-inf")] + [b for b in bounds if b not in (float("-inf"), float("inf"))] + [float("inf")]
    return (Bucketizer(splits=splits, inputCol="_order_key", outputCol=BUCKET, handleInvalid="keep")
            .transform(keyed).drop("_order_key"))


def _offsets(bucketed: DataFrame, size: Column, name: str) -> DataFrame:
    """Per bucket, the sum of ``size`` over all earlier buckets (bounded table)."""
    per_bucket = bucketed.groupBy(BUCKET).agg(size.alias("_size"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(per_bucket.select(
        BUCKET, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias(name)))


def global_row_number(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Number rows from 1 in the order of ``order_cols`` (ascending)."""
    bucketed = with_range_bucket(df, order_cols[0])
    local = Window.partitionBy(BUCKET).orderBy(*order_cols)
    offsets = _offsets(bucketed, F.count("*"), "_offset")
    return (bucketed.withColumn("_local", F.row_number().over(local))
            .join(offsets, BUCKET)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop(BUCKET, "_local", "_offset"))


def global_running_sum(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Running sum of ``value_col`` in ascending ``order_col`` order; rows with
    equal ``order_col`` share one value. NULL values add nothing, and the
    result is NULL until the first non-NULL value."""
    bucketed = with_range_bucket(df, order_col)
    local = Window.partitionBy(BUCKET).orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = _offsets(bucketed, F.sum(value_col), "_offset")
    offset_seen = _offsets(bucketed, F.count(value_col), "_seen")
    running = F.sum(value_col).over(local)
    return (bucketed.withColumn("_local", running)
            .join(offsets, BUCKET).join(offset_seen, BUCKET)
            .withColumn(name, F.when(F.col("_local").isNull() & (F.col("_seen") == 0), F.lit(None))
                        .otherwise(F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
                        .cast(df.schema[value_col].dataType if not isinstance(
                            df.schema[value_col].dataType, T.DecimalType) else T.DecimalType(29, 4)))
            .drop(BUCKET, "_local", "_offset", "_seen"))


def global_dense_rank(df: DataFrame, value_col: str, name: str) -> DataFrame:
    """Dense rank by ``value_col``, highest first: 1 plus the number of
    distinct greater values. Distinct values are ranked once and joined back."""
    values = df.select(value_col).distinct()
    ranked = global_row_number(
        values.withColumn("_neg", -F.col(value_col)), ["_neg"], name).drop("_neg")
    return df.join(ranked, value_col, "left").withColumn(name, F.col(name).cast("int"))
