"""Order totals against lines, and job runs against the audit log."""

import datetime as dt
from decimal import Decimal

from tidemart.operators.reconciliation import (batch_run_reconciliation, compare_states, order_total_mismatches,
                                               summarise_findings)


def test_order_totals(spark):
    d = Decimal
    orders = spark.createDataFrame([(1, d(5)), (2, d(5)), (3, d(0)), (4, None)],
                                   "sales_order_id long, sub_total decimal(19,4)")
    fact = spark.createDataFrame([(1, d(2)), (1, d(3)), (2, d(4)), (4, d(1)), (5, d(0))],
                                 "sales_order_id long, line_total decimal(19,4)")
    rows = {r[0]: tuple(r)[1:] for r in order_total_mismatches(orders, fact).collect()}
    assert rows == {2: (5, 4, 1, -1), 3: (0, None, 0, 0), 4: (None, 1, 1, 1), 5: (None, 0, 1, 0)}


def test_runs_against_audit(spark):
    t = dt.datetime(2025, 1, 1)
    later = dt.datetime(2025, 1, 2)
    runs = spark.createDataFrame(
        [("a", "j", "InProgress", None, t, None, t), ("a", "j", "Succeeded", None, t, later, later),
         ("b", "j", "Failed", None, later, later, later), ("b", "j", "Failed", None, later, later, later)],
        "run_id string, job_name string, status string, message string, run_start timestamp_ntz, "
        "run_end timestamp_ntz, last_updated timestamp_ntz")
    given = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("gone", 2), ("a", None), ("a", 4)],
                                  "run_id string, batch_id long")
    audit = spark.createDataFrame([(1, 5, 1, 0), (1, 2, 0, 3), (3, 1, 0, 0)],
                                  "batch_id int, rows_inserted long, rows_updated long, rows_closed long")
    rows = {r[0]: tuple(r)[1:] for r in batch_run_reconciliation(runs, given, audit).collect()}
    assert rows == {1: (2, 1, 1, "Failed", 2, 7, 1, 3, True), 2: (1, 0, 0, None, 0, 0, 0, 0, True),
                    3: (0, 0, 0, None, 1, 1, 0, 0, False), 4: (1, 1, 0, "Succeeded", 0, 0, 0, 0, False)}


def test_stored_rows_against_source(spark):
    source = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "c", 1), (4, None, 4)], "id long, name string, n int")
    stored = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, None, 4), (9, "x", 9)], "id long, name string, n int")
    findings = compare_states(source, stored, "id", "t")
    assert {tuple(r)[1:] for r in findings.collect()} == {
        (2, "name", "different", "b", "B"), (2, "n", "different", "5", None), (3, "name", "missing", "c", None),
        (3, "n", "missing", "1", None), (9, "name", "extra", None, "x"), (9, "n", "extra", None, "9")}
    counts = {tuple(r) for r in summarise_findings(findings, {"t": (stored, "id"), "u": (source, "id")}).collect()}
    assert counts == {("t", "name", 3, 1, 1, 1), ("t", "n", 3, 1, 1, 1), ("u", "name", 4, 0, 0, 0), ("u", "n", 4, 0, 0, 0)}
