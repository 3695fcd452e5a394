"""Staging tables by landing day, and silver rows traced back through them."""

import os

import pytest
from pyspark.sql import functions as F

from tidemart.operators.facts import FACT_COLUMNS
from tidemart.plans import changes, silver
from tidemart.schemas import FEEDS
from tidemart.sources.tables import read_feed


def test_staged_queries_keep_repeats_and_label(spark, odd_dir):
    for query, name in ((changes.stage_product_changes, "product_cdc"), (changes.stage_order_detail_changes, "order_detail_cdc")):
        staged = query(spark, odd_dir)
        ops = F.col("cdc_op").isin(*FEEDS[name].stage_ops)
        assert staged.count() == read_feed(spark, odd_dir, name).where(ops).count()
        assert {tuple(r) for r in staged.select("cdc_op", "operation_type").distinct().collect()} <= {
            (2, "INSERT"), (4, "UPDATE_AFTER")}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_silver_row_has_the_origin_of_its_values(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    traced = silver.trace_silver_rows(spark, root).cache()
    assert traced.where("source_file is null or days_waited < 0 or landed_on is null").count() == 0

    fact = silver.load_sales_order_facts(spark, root).select(FACT_COLUMNS).drop("cdc_op")
    lines = traced.where("table_name = 'silver.fact_sales_order'")
    assert lines.count() == fact.count()
    image = ["order_qty", "unit_price", "unit_price_discount", "line_total"]
    feed = read_feed(spark, root, "order_detail_cdc").select(
        F.col("sales_order_detail_id").alias("row_key"), "cdc_lsn", "cdc_seq", "cdc_op", *image).distinct()
    values = lines.join(feed, ["row_key", "cdc_lsn", "cdc_seq", "cdc_op"])
    same = values.join(fact.withColumnRenamed("sales_order_detail_id", "row_key"), ["row_key", *image])
    assert same.where("cdc_lsn = load_lsn and date_add(landed_on, days_waited) = to_date(load_ts)").count() == fact.count()

    for query, key, name, columns in (
            (silver.merge_product_history, "product_id", "product_cdc", ["name", "list_price", "standard_cost"]),
            (silver.merge_customer_history, "customer_id", "customer_cdc", ["account_number", "customer_type"])):
        versions = query(spark, root)
        origins = traced.where(F.col("table_name") == FEEDS[name].silver_table).drop("table_name")
        assert origins.count() == versions.count()
        feed = read_feed(spark, root, name).select(
            F.col(key).alias("row_key"), "cdc_lsn", "cdc_seq", "cdc_op", *columns).distinct()
        found = origins.join(feed, ["row_key", "cdc_lsn", "cdc_seq", "cdc_op"]).join(
            versions.withColumnRenamed(key, "row_key"), ["row_key", "valid_from", *columns])
        assert found.where("days_waited = 0 and cdc_lsn = load_lsn").count() == versions.count()
