"""The tables the corpus jobs read, and the columns they rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Text is split into words at ASCII white space only.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")
