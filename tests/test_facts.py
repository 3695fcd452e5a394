"""The single-pass fact replay against a row-by-row replay of each landing day."""

import os

import pytest
from pyspark.sql import functions as F

from bruteforce import load_rows, replay_fact
from tidemart.operators.facts import FACT_COLUMNS, FactReplay, empty_fact
from tidemart.session import cut_lineage
from tidemart.sources.tables import read_feed, table_path


def _strs(rows):
    return sorted(tuple(str(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_fact_replay_matches_row_by_row(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    details = load_rows(table_path(root, "order_detail_cdc"))
    headers = load_rows(table_path(root, "order_header_cdc"))
    fact, counts, waiting, rejected = replay_fact(details, headers)
    replay = FactReplay(read_feed(spark, root, "order_detail_cdc"), read_feed(spark, root, "order_header_cdc"))
    got = replay.fact().select(FACT_COLUMNS).collect()
    assert _strs(got) == _strs([tuple(r[c] for c in FACT_COLUMNS) for r in fact])

    got_counts = {r["ingest_date"]: (r["rows_inserted"], r["rows_updated"]) for r in replay.load_counts().collect()}
    got_counts = {d.year * 10000 + d.month * 100 + d.day: v for d, v in got_counts.items()}
    assert {k: v for k, v in counts.items() if v != (0, 0)} == got_counts

    assert _strs(replay.rejected_corrections().collect()) == _strs(rejected)

    days = (read_feed(spark, root, "order_detail_cdc").select(F.col("ingest_date").alias("b"))
            .union(read_feed(spark, root, "order_header_cdc").select(F.col("ingest_date").alias("b")))
            .distinct())
    got_wait = {r["batch_id"]: (r["waiting_lines"], r["waiting_orders"], r["deleted_orders"], r["oldest_wait_date"])
                for r in replay.waiting_lines(days).collect()}
    assert got_wait == waiting


def test_fact_replay_deals_each_feed_out_few_times(spark, odd_dir):
    replay = FactReplay(read_feed(spark, odd_dir, "order_detail_cdc"), read_feed(spark, odd_dir, "order_header_cdc"))
    plan = replay.fact()._jdf.queryExecution().executedPlan().toString()
    # headers by order, inserts by order and by line, updates by line
    assert plan.count("Exchange hashpartitioning(") <= 4


def test_dealt_lines_are_sorted_once(spark, odd_dir):
    written = []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        FactReplay(read_feed(spark, odd_dir, "order_detail_cdc"), read_feed(spark, odd_dir, "order_header_cdc"),
                   keep=lambda df, name: written.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # inserts by line and day; updates by line and day, and by line for the join
    assert written[0].count("Sort [sales_order_detail_id") <= 3


def test_folded_lines_hold_a_state_only_where_a_correction_applied(spark, odd_dir):
    written = []
    replay = FactReplay(read_feed(spark, odd_dir, "order_detail_cdc"), read_feed(spark, odd_dir, "order_header_cdc"),
                        keep=lambda df, name: written.append(df) or df)
    applied = F.coalesce(F.exists("log", lambda e: e["applied"]), F.lit(False))
    assert written[0].where(F.col("state").isNotNull() != applied).isEmpty()
    assert replay.corrected.where("state.load_lsn is null").isEmpty()


def test_a_load_deals_line_changes_out_few_times(spark, odd_dir):
    details, headers = (read_feed(spark, odd_dir, n) for n in ("order_detail_cdc", "order_header_cdc"))
    details = details.withColumn("order_date", F.lit(None).cast("date"))
    first = details.agg(F.min("ingest_date")).first()[0]
    written = []
    replay = FactReplay(details, headers, keep=lambda df, name: written.append(df) or cut_lineage(df, name),
                        stored=cut_lineage(empty_fact(spark)), first_day=first)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [df.select("*")._jdf.queryExecution().executedPlan().toString()
                 for df in (written[0], replay.carried_lines(first))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # headers and inserts by order, inserts, updates and known lines by line
    assert plans[0].count("Exchange hashpartitioning(") <= 5
    # lines that still wait are read from the folded lines, not from the changes
    assert "LeftAnti" not in plans[1]
