"""Readers for the raw inputs: change feeds, lookups and run records.

Every table is read with its declared schema, so a file written with a wider
or looser type is conformed on read and column pruning reaches the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.cdc import landing_date
from tidemart.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root`` (one Parquet dataset each)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table by name with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a change feed and add its landing day, ``ingest_date``."""
    return read_table(spark, root, name).withColumn("ingest_date", landing_date("ingest_ts"))


def read_feed_until(spark: SparkSession, root: str, name: str, last_day) -> DataFrame:
    """A change feed restricted to the landing days up to and including ``last_day``.

    The predicate is on ``ingest_ts`` so that it reaches the Parquet scan.
    """
    bound = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    return read_feed(spark, root, name).where(F.col("ingest_ts") < bound)
