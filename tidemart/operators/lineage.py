"""Tracing silver rows back to the staged change that their values come from.

Staged rows carry ``source_file`` and ``ingest_date``. Exact repeats of a change
count as one origin, the copy that landed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.cdc import OP_INSERT, OP_UPDATE_AFTER, OP_UPDATE_BEFORE
from tidemart.schemas import ORDER_DETAIL, TableSpec

ORIGIN = ["cdc_lsn", "cdc_seq", "cdc_op", "landed_on", "source_file"]


def _origins(staged: DataFrame, key: str) -> DataFrame:
    """Distinct staged changes with their first landing."""
    first = F.min(F.struct(F.col("ingest_date").alias("landed_on"), "source_file"))
    return (staged.groupBy(F.col(key).alias("row_key"), "cdc_lsn", "cdc_seq", "cdc_op").agg(first.alias("f"))
            .select("row_key", "cdc_lsn", "cdc_seq", "cdc_op", "f.*"))


def _last(matches: DataFrame, by: list[str]) -> DataFrame:
    """Per row, the origin that comes last in log order."""
    return (matches.groupBy(*by).agg(F.max_by(F.struct(*ORIGIN), F.struct("cdc_seq", "cdc_op")).alias("o"))
            .select(*by, "o.*"))


def version_origins(versions: DataFrame, staged: DataFrame, spec: TableSpec) -> DataFrame:
    """The image that opened each version of a Type 2 dimension: the last change at the
    version's log position among those that landed on the day it was opened.

    A copy that lands again on a later day is not matched with that day's versions,
    because an applied log position never opens a second version.
    """
    rows = versions.select(F.col(spec.key).alias("row_key"), "valid_from", F.col("load_lsn").alias("cdc_lsn"),
                           F.to_date("load_ts").alias("loaded_on"))
    changes = _origins(staged.where(F.col("cdc_op") != OP_UPDATE_BEFORE), spec.key)
    found = rows.join(changes, ["row_key", "cdc_lsn"]).where(F.col("landed_on") == F.col("loaded_on"))
    return _traced(_last(found, ["row_key", "valid_from", "loaded_on"]), spec)


def line_origins(corrected: DataFrame, staged: DataFrame) -> DataFrame:
    """The last correction applied to each fact line, or else the insert it was loaded from.

    ``corrected`` holds the folded lines of the fact load (``FactReplay.corrected``).
    """
    changed = F.exists("log", lambda entry: entry["applied"])
    lines = corrected.select(F.col("sales_order_detail_id").alias("row_key"), F.col("state")["load_lsn"].alias("cdc_lsn"),
                             F.when(changed, OP_UPDATE_AFTER).otherwise(OP_INSERT).alias("cdc_op"),
                             F.col("load_b").alias("first_load"), F.col("state")["load_b"].alias("loaded_on"))
    found = lines.join(_origins(staged, ORDER_DETAIL.key), ["row_key", "cdc_lsn", "cdc_op"])
    # An update is judged on its landing day, or when its line is loaded if that comes later.
    judged = F.greatest("landed_on", "first_load")
    applied = F.when(F.col("cdc_op") == OP_INSERT, F.col("landed_on") <= F.col("loaded_on")).otherwise(
        judged == F.col("loaded_on"))
    origin = _last(found.where(applied), ["row_key", "loaded_on"])
    return _traced(origin.withColumn("valid_from", F.lit(None).cast("timestamp_ntz")), ORDER_DETAIL)


def _traced(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.select(F.lit(spec.silver_table).alias("table_name"), "row_key", "valid_from", "cdc_lsn", "cdc_seq",
                       "cdc_op", "landed_on", F.datediff("loaded_on", "landed_on").alias("days_waited"), "source_file")
