"""Queries with a SQL statement of their result, checked against DuckDB."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from tidemart.plans import changes, monitoring
from tidemart.sources.tables import table_path

TABLES = ["product_cdc", "customer_cdc", "order_header_cdc", "order_detail_cdc", "job_runs"]

CASES = {
    "recent_runs": (monitoring.recent_runs, monitoring.RECENT_RUNS_SQL),
    "run_status_summary": (monitoring.run_status_summary, monitoring.RUN_STATUS_SUMMARY_SQL),
    "failed_runs": (monitoring.failed_runs, monitoring.FAILED_RUNS_SQL),
    "run_durations": (monitoring.run_durations, monitoring.RUN_DURATIONS_SQL),
    "long_running_runs": (monitoring.long_running_runs, monitoring.LONG_RUNNING_RUNS_SQL),
    "null_key_counts": (changes.null_key_counts, changes.NULL_KEY_COUNTS_SQL),
    "staged_change_counts": (changes.staged_change_counts, changes.STAGED_CHANGE_COUNTS_SQL),
    "repeated_change_report": (changes.repeated_change_report, changes.REPEATED_CHANGE_REPORT_SQL),
    "order_header_upsert": (changes.order_header_upsert, changes.ORDER_HEADER_UPSERT_SQL),
    "data_quality_score": (changes.data_quality_score, changes.DATA_QUALITY_SCORE_SQL),
    "conform_dimension_changes": (changes.conform_dimension_changes, changes.CONFORM_DIMENSION_CHANGES_SQL),
    "unprocessed_transactions": (changes.unprocessed_transactions, changes.UNPROCESSED_TRANSACTIONS_SQL),
    "change_snapshot_diff": (changes.change_snapshot_diff, changes.CHANGE_SNAPSHOT_DIFF_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return str(v) if v is not None else None


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=str)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_duckdb(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    fn, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in fn(spark, root).collect()]
    assert _rows(got) == _rows(expected)
