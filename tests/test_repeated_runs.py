"""What later runs add to what earlier ones stored."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemart.functions.ordering import global_dense_rank, global_row_number, global_running_sum
from tidemart.operators.facts import FactReplay
from tidemart.schemas import PRODUCT
from tidemart.sources.extract import LandingArea, changes_in_range
from tidemart.sources.tables import read_feed


def test_two_extracts_of_one_landing_day_keep_all_rows(spark, small_dir, tmp_path):
    feed = read_feed(spark, small_dir, "product_cdc").where("cdc_op <> 3")
    marks = [bytes(r[0]) for r in feed.select("cdc_lsn").distinct().orderBy("cdc_lsn").collect()]
    day = feed.withColumn("ingest_date", F.lit(dt.date(2025, 1, 1)))
    area, middle, last = LandingArea(spark, str(tmp_path / "landed")), marks[len(marks) // 2], marks[-1]
    for start, end in ((None, middle), (middle, last), (middle, last)):  # the second range runs twice
        area.finish("product_cdc", start, end, area.land(changes_in_range(day, start, end), "product_cdc"))
    landed = area.read("product_cdc", PRODUCT.schema)
    assert landed.count() == feed.count() and area.mark("product_cdc") == last
    area.finish("product_cdc", None, middle, area.land(changes_in_range(day, None, middle), "product_cdc"))
    assert area.read("product_cdc", PRODUCT.schema).count() == changes_in_range(feed, None, middle).count()


def test_a_failed_extract_runs_again_with_newer_changes(spark, small_dir, tmp_path):
    feeds = {n: read_feed(spark, small_dir, n) for n in ("product_cdc", "customer_cdc")}
    early = {n: f.where("ingest_date < '2025-01-01'") for n, f in feeds.items()}
    area = LandingArea(spark, str(tmp_path / "landed"))
    first = area.extract(early)
    store, area.finish = area.finish, None  # the second run lands rows, then fails
    with pytest.raises(TypeError):
        area.extract({n: f.where("ingest_date < '2025-06-01'") for n, f in feeds.items()})
    assert area.mark("product_cdc") == first
    assert area.read("product_cdc", PRODUCT.schema).count() == early["product_cdc"].where("cdc_op <> 3").count()
    area.finish = store
    assert area.extract(feeds) > first
    columns = PRODUCT.schema.names
    got, want = area.read("product_cdc", PRODUCT.schema), feeds["product_cdc"].where("cdc_op <> 3")
    missed = want.join(area.extracts().where("run = 1").select("to_lsn").limit(1), want.cdc_lsn > F.col("to_lsn"), "left_semi")
    late = want.where("ingest_date >= '2025-01-01'").exceptAll(missed).select(columns)  # landed late, below the first mark
    assert got.select(columns).unionByName(late).exceptAll(want.select(columns)).isEmpty()
    assert got.count() + late.count() == want.count()
    day = want.agg(F.max("ingest_date")).first()[0]
    assert area.read("product_cdc", PRODUCT.schema, day, day).count() == want.where(F.col("ingest_date") == day).count() > 0
    assert area.read("product_cdc", PRODUCT.schema, "1999-01-01", "1999-01-01").count() == 0


def test_nothing_landed_reads_as_no_rows(spark, small_dir, tmp_path):
    area = LandingArea(spark, str(tmp_path / "none"))
    assert area.read("product_cdc", PRODUCT.schema).count() == 0 == area.marks().count()
    area.extract({"product_cdc": read_feed(spark, small_dir, "product_cdc").limit(0)})
    assert area.read("product_cdc", PRODUCT.schema).count() == 0


def test_orderings_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "k string, v decimal(19,4)")
    assert global_row_number(empty, ["k"], "n").count() == 0
    assert global_running_sum(empty, "k", "v", "n").count() == 0
    assert global_dense_rank(empty, "v", "n").count() == 0


def test_a_line_inserted_again_under_another_order_takes_its_customer(spark, odd_dir):
    headers, details = (read_feed(spark, odd_dir, n) for n in ("order_header_cdc", "order_detail_cdc"))
    day = F.lit(dt.date(2025, 1, 1))
    header = headers.where("cdc_op = 2 and customer_id is not null").limit(1)
    line = details.where("cdc_op = 2 and product_id is not null and sales_order_detail_id is not null").limit(1)
    at = lambda df, n: df.withColumns({"cdc_lsn": F.unhex(F.lpad(F.lit(str(n)), 20, "0")), "ingest_date": F.date_add(day, n)})
    orders = at(header.withColumns({"sales_order_id": F.lit(10).cast("long"), "customer_id": F.lit(1).cast("long")}), 1).unionByName(
        at(header.withColumns({"sales_order_id": F.lit(20).cast("long"), "customer_id": F.lit(2).cast("long")}), 1))
    lines = at(line.withColumn("sales_order_id", F.lit(10).cast("long")), 1).unionByName(
        at(line.withColumn("sales_order_id", F.lit(20).cast("long")), 3))
    rows = FactReplay(lines, orders).fact().select("sales_order_id", "customer_id").collect()
    assert [tuple(r) for r in rows] == [(10, 1)]
