"""Type conversion and quality rules given as data."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators.conversion import convert
from tidemart.operators.rules import Rule, check_table, score_rules
from tidemart.schemas import FEEDS
from tidemart.sources.tables import read_table


@pytest.mark.parametrize("name", list(FEEDS))
def test_feeds_survive_their_way_through_text(spark, odd_dir, name):
    feed, spec = read_table(spark, odd_dir, name), FEEDS[name]
    texts = feed.select("cdc_lsn", "cdc_seq", "cdc_op", *[F.col(c).cast("string").alias(c) for c in spec.columns], "ingest_ts")
    number = next(c for c in spec.columns[1:] if isinstance(spec.schema[c].dataType, T.NumericType))
    wrong = texts.withColumn(number, F.when(F.col(spec.key) % 7 == 0, F.lit("12 pieces")).otherwise(F.col(number)))
    good, refused = convert(wrong, spec.schema)  # the wrong texts are made up for the test
    keep = F.coalesce(F.col(spec.key) % 7 != 0, F.lit(True))
    want = feed.where(keep).select(good.columns)
    assert good.dtypes == want.dtypes and good.exceptAll(want).isEmpty() and good.count() == want.count()
    assert refused.count() == feed.where(~keep).count() > 0
    assert refused.select("column_name", "bad_text").distinct().collect() == [(number, "12 pieces")]


def test_conversion_defaults_widths_and_missing_values(spark):
    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("price", T.DecimalType(9, 2)),
                           T.StructField("day", T.DateType()), T.StructField("name", T.StringType())])
    rows = spark.createDataFrame([("1", "2.50", "2025-02-28", "abcdef"), ("2", None, None, ""), (None, "1", None, "x"),
                                  ("4", "1,5", "2025-02-30", "x"), ("5", "", None, "x")], "id string, price string, day string, name string")
    good, refused = convert(rows, schema, defaults={"price": 0}, widths={"name": 3})
    assert sorted(map(tuple, good.collect())) == [(1, Decimal("2.50"), dt.date(2025, 2, 28), "abc"), (2, Decimal(0), None, "")]
    assert sorted((r.id or "", r.column_name, r.bad_text, r.reason) for r in refused.collect()) == [
        ("", "id", None, "missing"), ("4", "price", "1,5", "not a decimal(9,2)"), ("5", "price", "", "not a decimal(9,2)")]


def test_rules_are_data(spark):
    rows = spark.createDataFrame([(1, "a", 5), (2, "a", None), (3, None, -1), (4, "b", 7)], "id long, code string, n int")
    codes = spark.createDataFrame([("a",), ("a",), (None,)], "code string")
    rules = [Rule("t", "positive", holds="n > 0"), Rule("t", "code unique", unique="code"),
             Rule("t", "code known", known=("code", "codes", "code"))]
    checked = check_table(rows, "id", rules, {"codes": codes})
    assert {r.row_key: r.broken for r in checked.collect()} == {
        "1": ["code unique"], "2": ["positive", "code unique"], "3": ["positive", "code unique", "code known"], "4": ["code known"]}
    got = {r.rule: (r.rows_checked, r.rows_failed, r.pass_rate) for r in score_rules({"t": checked}, rules).collect()}
    assert got == {"positive": (4, 2, 0.5), "code unique": (4, 3, 0.25), "code known": (4, 2, 0.5)}
    more = [*rules, Rule("t", "short", holds="length(code) < 2")]
    none = score_rules({"t": check_table(rows.limit(0), "id", more, {"codes": codes})}, more).collect()
    assert [(r.rows_checked, r.pass_rate) for r in none] == [(0, None)] * 4
