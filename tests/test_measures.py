"""Measures on a hand-worked star: products A and B in category X, C with no
category, D in Y and unsold; customer c4 without sales; calendar 2023-2024."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemart.operators import measures
from tidemart.operators.star import Star, calendar

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    product = spark.createDataFrame(
        [(1, "A", "X"), (2, "B", "X"), (3, "C", None), (4, "D", "Y")],
        "product_key bigint, product_name string, category_name string")
    customer = spark.createDataFrame(
        [(1, 101, "S1", "K"), (2, 102, "S2", "K"), (3, 103, "S1", "K"), (4, 104, "S3", "L")],
        "customer_key bigint, customer_id bigint, state_province_name string, country_region_name string")
    territory = spark.createDataFrame([(1, 1, "T")], "territory_key bigint, territory_id int, territory_name string")
    dates = calendar(spark.createDataFrame([(D(2023, 1, 1), D(2024, 12, 31))], "start date, end date"))
    lines = [(1, 1, 1, 1, D(2023, 1, 10), "100"), (1, 2, 2, 1, D(2023, 1, 10), "300"),
             (2, 3, 1, 2, D(2023, 3, 5), "400"), (3, 4, 3, 2, D(2024, 1, 10), "500"),
             (4, 5, 2, 3, D(2024, 1, 20), "100")]
    fact = spark.createDataFrame(
        [(o, l, p, c, int(d.strftime("%Y%m%d")), None, 1, 1, Decimal(t), Decimal(0), Decimal(t))
         for o, l, p, c, d, t in lines],
        "sales_order_id bigint, sales_order_detail_id bigint, product_key bigint, customer_key bigint, "
        "order_date_key int, ship_date_key int, territory_key bigint, order_qty int, unit_price decimal(19,4), "
        "unit_price_discount decimal(19,4), line_total decimal(19,4)")
    return Star(fact=fact, product=product, customer=customer, territory=territory, date=dates)


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_totals_and_average_order(star):
    assert sum(r["total_sales"] for r in measures.total_sales_by_month(star).collect()) == 1400
    aov = measures.average_order_value_by_territory(star).first()
    assert aov["order_count"] == 4 and aov["average_order_value"] == 350
    assert measures.sales_per_customer_by_territory(star).first()["unique_customers"] == 3


def test_period_measures(star):
    mtd = _map(measures.sales_month_to_date(star), "date", "sales_mtd")
    assert mtd[D(2024, 1, 15)] == 500 and mtd[D(2024, 1, 1)] is None
    ytd = {(r["year"], r["month"]): r["sales_ytd"] for r in measures.sales_year_to_date(star).collect()}
    assert ytd[(2023, 3)] == 800
    mom = {(r["year"], r["month"]): r["mom_growth"] for r in measures.month_over_month_growth(star).collect()}
    assert mom[(2023, 2)] == -1 and mom[(2023, 3)] is None
    yoy = {(r["year"], r["month"]): r["yoy_growth"] for r in measures.year_over_year_growth(star).collect()}
    assert yoy[(2024, 1)] == 0.5 and yoy[(2024, 3)] == -1
    color = {(r["year"], r["month"]): r["growth_color"] for r in measures.growth_color(star).collect()}
    assert color[(2024, 1)] == "Green" and color[(2024, 3)] == "Red" and color[(2023, 1)] == "Red"


def test_category_rank_and_running(star):
    cats = _map(measures.sales_by_category(star), "category_name", "total_sales")
    assert cats == {"X": 900, None: 500, "Y": None}
    top = _map(measures.top_products_by_sales(star, n=1), "product_name", "sales_rank")
    assert top == {"A": 1, "C": 1}
    running = _map(measures.product_running_total(star), "product_name", "running_total")
    assert running == {"A": 500, "B": 900, "C": 1400, "D": 1400}
    ranks = _map(measures.customer_sales_rank(star), "customer_id", "sales_rank")
    assert ranks == {102: 1, 101: 2, 103: 3, 104: 4}
    seg = _map(measures.customer_value_segments(star), "customer_id", "segment")
    assert seg[104] == "At Risk"


def test_moving_average(star):
    avg = _map(measures.sales_moving_average_30d(star), "date", "moving_average")
    assert avg[D(2024, 2, 8)] == 300 and avg[D(2024, 2, 9)] == 100


def test_shares_sum_to_one(star):
    shares = measures.state_sales_share(star).groupBy("country_region_name").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1) < 1e-9 for r in shares.collect())


def test_report_page_drops_the_right_filters(star):
    by = ["country_region_name", "state_province_name", "category_name"]

    def page(filters):
        rows = measures.report_page(star, by, "2024-01-01", "2024-01-31", filters).collect()
        return {(r["state_province_name"], r["category_name"]): r for r in rows}

    cells = page({})
    assert set(cells) == {("S1", "X"), ("S2", None)}
    assert cells[("S1", "X")]["total_sales"] == 100 and cells[("S1", "X")]["sales_previous_year"] == 400
    assert cells[("S1", "X")]["yoy_growth"] == -0.75 and cells[("S2", None)]["yoy_growth"] is None
    assert cells[("S1", "X")]["state_share"] == 1
    # a state or product filter leaves the other states and products in the denominators
    by_country = measures.report_page(star, ["country_region_name", "state_province_name"], "2024-01-01",
                                      "2024-01-31", {"state_province_name": ["S1"]}).collect()
    assert [(r["state_province_name"], r["state_share"]) for r in by_country] == [("S1", 100 / 600)]
    by_product = measures.report_page(star, ["country_region_name", "product_name"], "2023-01-01", "2023-12-31",
                                      {"product_name": ["A"]}).collect()
    assert [(r["product_name"], r["product_share"]) for r in by_product] == [("A", 500 / 800)]
    assert set(page({"category_name": [None]})) == {("S2", None)}


def test_products_bought_together(spark):
    fact = spark.createDataFrame([(1, 7), (1, 8), (1, 8), (2, 8), (2, 7), (3, 9), (4, 7), (4, 9)],
                                 "sales_order_id long, product_id long")
    rows = {tuple(r)[:5]: r["lift"] for r in measures.products_bought_together(fact).collect()}
    assert rows == {(7, 8, 2, 3, 2): 4 * 2 / 6, (7, 9, 1, 3, 2): 4 / 6}


def test_product_share_of_a_year(star):
    assert _map(measures.product_sales_share(star, 2023), "product_name", "share") == {"A": 0.625, "B": 0.375}


def test_unique_customers(star):
    exact = {(r["year"], r["month"]): r["unique_customers"] for r in measures.unique_customers_by_month(star).collect()}
    assert exact == {(2023, 1): 1, (2023, 3): 1, (2024, 1): 2}
    rough = measures.approx_unique_customers_by_month(star).collect()
    assert {(r["year"], r["month"]): r["unique_customers_approx"] for r in rough} == exact


def test_segment_thresholds(spark, star):
    totals = ["10000", "9999.99", "5000", "4999.99", "1000", "999.99", None]
    rows = spark.createDataFrame([(k, t and Decimal(t)) for k, t in enumerate(totals)], "k int, total decimal(19,4)")
    labels = [r["s"] for r in rows.select("k", measures.segment_of(F.col("total")).alias("s")).orderBy("k").collect()]
    assert labels == ["High Value", "Medium Value", "Medium Value", "Low Value", "Low Value", "At Risk", "At Risk"]
    assert [tuple(r) for r in measures.customer_segment_sizes(star).collect()] == [("At Risk", 4, 1400)]


def test_states_and_quantities(star):
    assert _map(measures.sales_by_state(star), "state_province_name", "total_sales") == {"S1": 500, "S2": 900, "S3": None}
    assert _map(measures.total_quantity_by_category(star), "category_name", "total_quantity") == {"X": 4, None: 1}


def test_earlier_periods_and_captions(star):
    def by_month(df, value):
        return {(r["year"], r["month"]): r[value] for r in df.collect()}

    month = by_month(measures.sales_previous_month(star), "sales_previous_month")
    assert len(month) == 24 and month[(2023, 1)] is None and month[(2023, 2)] == 400 and month[(2024, 2)] == 600
    year = by_month(measures.sales_previous_year(star), "sales_previous_year")
    assert len(year) == 24 and year[(2023, 3)] is None and year[(2024, 1)] == 400 and year[(2024, 3)] == 400
    assert _map(measures.report_date_caption(star), "year", "caption") == {
        y: f"Sales Report: {y}-01-01 to {y}-12-31" for y in (2023, 2024)}


def test_trend_page_keeps_earlier_periods(star):
    rows = measures.trend_page(star, ["category_name"], "2024-01-05", "2024-02-10", {"state_province_name": ["S1", "S2"]}).collect()
    got = {(r["category_name"], r["month"]): r for r in rows}
    assert set(got) == {(c, m) for c in ("X", "Y", None) for m in (1, 2)}
    january = got["X", 1]
    assert (january["total_sales"], january["sales_mtd"], january["sales_previous_month"]) == (100, 100, None)
    assert (january["sales_previous_year"], january["yoy_growth"]) == (400, -0.75)  # 5 to 31 January 2023
    assert january["moving_average"] == 100 and (january["first_date"], january["last_date"]) == (D(2024, 1, 5), D(2024, 1, 31))
    february = got["X", 2]
    assert (february["total_sales"], february["sales_ytd"], february["sales_previous_month"], february["mom_growth"]) == (None, 100, 100, -1)
    assert got[None, 1]["total_sales"] == 500 and got["Y", 1]["sales_ytd"] is None
    days = measures.trend_page(star, [], "2024-01-09", "2024-01-21", each="day").orderBy("last_date").collect()
    want = [r["sales_mtd"] for r in measures.sales_month_to_date(star).where("date between '2024-01-09' and '2024-01-21'").orderBy("date").collect()]
    assert [r["sales_mtd"] for r in days] == want and want[0] is None and want[-1] == 600
    assert measures.trend_page(star, ["customer_id"], "2024-01-01", "2024-01-31", {"category_name": [None]}).where("total_sales = 500").count() == 1


def test_customer_page_ranks_among_all_customers(star):
    star = replace(star, customer=star.customer.withColumn("full_name", F.lit("n")))
    rows = measures.customer_page(star, "2023-01-01", "2023-12-31", {"category_name": ["X"], "state_province_name": ["S1", "S3"]}).collect()
    got = {r["customer_id"]: (r["total_sales"], r["order_count"], r["sales_rank"], r["segment"]) for r in rows}
    # 102, who is not selected, has 400 as well
    assert got == {101: (400, 1, 1, "At Risk"), 103: (None, 0, 2, "At Risk"), 104: (None, 0, 2, "At Risk")}


def test_stored_bitmaps_count_customers_of_any_range(spark, star):
    far = star.fact.withColumn("customer_key", F.when(F.col("customer_key") == 1, 70_000).otherwise(F.col("customer_key")).cast("long"))
    wide = replace(star, fact=far, customer=star.customer.withColumn("customer_key", F.expr("if(customer_key = 1, 70000, customer_key)")))
    daily = measures.daily_customers(wide, ["category_name"])
    for first, last in ((None, None), ("2023-01-10", "2023-01-10"), ("2023-02-01", "2024-01-15"), ("2030-01-01", None)):
        rows = measures._with_attributes(wide, ["category_name"]).where(
            F.col("order_date").between(F.lit(first or "0001-01-01").cast("date"), F.lit(last or "9999-01-01").cast("date")))
        want = _map(rows.groupBy("category_name").agg(F.count_distinct("customer_key").alias("n")), "category_name", "n")
        assert _map(measures.unique_customers(daily, ["category_name"], first, last), "category_name", "unique_customers") == want


def test_holidays_against_the_same_weekday(spark, star):
    days = spark.createDataFrame([(D(2023, 1, 1), D(2024, 12, 31))], "start date, end date")
    holidays = spark.createDataFrame([(None, 1, 10), (None, 1, 10), (2024, 1, 13), (2024, 6, 1)], "year int, month int, day int")
    dates = calendar(days, holidays)
    assert {r["date"] for r in dates.where("is_holiday").collect()} == {
        D(2023, 1, 10), D(2024, 1, 10), D(2024, 1, 13), D(2024, 6, 1)}
    assert dates.count() == star.date.count() and dates.columns == star.date.columns
    rows = {r["date"]: tuple(r)[1:] for r in measures.holiday_sales_effect(replace(star, date=dates)).collect()}
    # 13 January 2024 is compared with five Saturdays, of which the 20th sold 100; later ones lie outside the span.
    assert rows == {D(2023, 1, 10): ("Tuesday", 400, 0.0, None), D(2024, 1, 10): ("Wednesday", 500, 0.0, None),
                    D(2024, 1, 13): ("Saturday", 0, 20.0, -1.0)}


def test_margin_takes_the_cost_of_the_order_date(spark):
    change, end = dt.datetime(2025, 1, 10, 2), dt.datetime(9999, 12, 31)
    products = spark.createDataFrame(
        [(1, 7, Decimal(2), dt.datetime(2025, 1, 1, 2), change), (1, 8, Decimal(3), change, end),
         (2, None, Decimal(1), dt.datetime(2025, 1, 1, 2), end)],
        "product_id long, product_subcategory_id int, standard_cost decimal(19,4), valid_from timestamp_ntz, valid_to timestamp_ntz")
    # The price changes at 02:00 on the 10th, so lines of that day still have the old cost.
    fact = spark.createDataFrame(
        [(1, D(2025, 1, 10), 5, Decimal(20)), (1, D(2025, 1, 10), 1, Decimal(4)), (1, D(2025, 1, 11), 2, Decimal(6)),
         (2, D(2025, 1, 5), 1, Decimal(0)), (2, D(2025, 1, 1), 1, Decimal(9)), (3, D(2025, 2, 1), 1, Decimal(9))],
        "product_id long, order_date date, order_qty smallint, line_total decimal(19,4)")
    subcategory = spark.createDataFrame([(7, 70), (8, None)], "product_subcategory_id int, product_category_id int")
    category = spark.createDataFrame([(70, "Bikes")], "product_category_id int, name string")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in measures.gross_margin_by_category(fact, products, subcategory, category).collect()}
    assert rows == {(2025, 1, "Bikes"): (24, 12, 12, 0.5, 0), (2025, 1, None): (15, 7, -1, -1 / 6, 1),
                    (2025, 2, None): (9, None, None, None, 1)}
