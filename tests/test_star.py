"""Gold tables on hand-worked rows."""

import datetime as dt
from decimal import Decimal

from tidemart.operators import star
from tidemart.operators.facts import FACT_COLUMNS, empty_fact

SPAN = "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
ERA = (dt.datetime(2025, 1, 1), dt.datetime(9999, 12, 31))


def test_customer_address_person_and_type(spark):
    versions = spark.createDataFrame(
        [(3, 30, 1, "A3", "I", *ERA, True), (1, 10, 1, "A1", "I", *ERA, True), (2, 99, None, "A2", "S", *ERA, True),
         (4, 10, 1, "A4", "I", *ERA, False)],
        "customer_id long, person_id long, territory_id int, account_number string, customer_type string, " + SPAN)
    person = spark.createDataFrame([(10, "Ann", "Lee"), (30, "Bo", None)],
                                   "business_entity_id long, first_name string, last_name string")
    links = spark.createDataFrame([(1, 8, 2), (1, 7, 2), (1, 5, 1), (3, 5, 1)],
                                  "customer_id long, address_id long, address_type_id int")
    address = spark.createDataFrame([(5, "E", 1), (7, "F", 1), (8, "G", 1)],
                                    "address_id long, city string, state_province_id int")
    state = spark.createDataFrame([(1, "S", "C")], "state_province_id int, name string, country_region_name string")
    territory = spark.createDataFrame([(1, "T")], "territory_id int, name string")
    lookups = person, links, address, state, territory
    rows = star.gold_dim_customer(versions, *lookups).orderBy("customer_key").collect()
    assert [(r.customer_key, r.customer_id, r.full_name, r.customer_type, r.city, r.territory_name) for r in rows] == [
        (1, 1, "Ann Lee", "Individual", "F", "T"), (2, 2, " ", "Store", None, None), (3, 3, "Bo ", "Individual", None, "T")]
    assert [r.customer_id for r in star.gold_dim_customer_history(versions, *lookups).collect()] == [1]


def test_fact_keys_and_dropped_lines(spark):
    day, money = dt.date(2025, 1, 2), Decimal(1)

    def line(number, product, customer, ordered=day, shipped=None, territory=1):
        return (number, 1, customer, product, ordered, shipped, None, 2, money, money, money, territory, None, None, 1, 2)

    fact = spark.createDataFrame([line(9, 5, 6, shipped=day), line(3, 5, 6, territory=None), line(4, 50, 60),
                                  line(5, 5, 60), line(6, 5, 6, dt.date(2030, 1, 1))], empty_fact(spark).schema)
    assert fact.columns == FACT_COLUMNS
    product = spark.createDataFrame([(5, 51)], "product_id long, product_key long")
    customer = spark.createDataFrame([(6, 61)], "customer_id long, customer_key long")
    dates = star.calendar(spark.createDataFrame([(day, day)], "start date, end date"))
    territory = spark.createDataFrame([(1, 11)], "territory_id int, territory_key long")
    rows = star.number_facts(star.gold_fact_sales(fact, product, customer, dates, territory)).collect()
    assert sorted((r.fact_key, r.sales_order_detail_id, r.product_key, r.customer_key, r.ship_date_key, r.territory_key)
                  for r in rows) == [(1, 3, 51, 61, None, None), (2, 9, 51, 61, 20250102, 11)]
    dropped = star.dropped_sales_lines(fact, product, customer, dates).collect()
    assert {r.sales_order_detail_id: r.reason for r in dropped} == {
        4: "product not current", 5: "customer not current", 6: "order date outside calendar"}


def test_products_territories_and_calendar(spark):
    later = dt.datetime(2025, 6, 1)
    versions = spark.createDataFrame(
        [(7, "B", 1, later, ERA[1], True), (7, "A", 1, ERA[0], later, False), (5, "C", None, *ERA, True),
         (6, "gone", 1, ERA[0], later, False), (8, "D", 2, *ERA, True)],
        "product_id long, name string, product_subcategory_id int, " + SPAN).selectExpr(
        "*", "'N' product_number", "'Red' color", "1.0 standard_cost", "2.0 list_price")
    subcategory = spark.createDataFrame([(1, 3, "Road"), (2, None, "Loose")],
                                        "product_subcategory_id int, product_category_id int, name string")
    category = spark.createDataFrame([(3, "Bikes")], "product_category_id int, name string")
    shown = "product_key", "product_id", "product_name", "subcategory_name", "category_name"
    current = star.gold_dim_product(versions, subcategory, category).select(*shown).orderBy("product_key")
    assert [tuple(r) for r in current.collect()] == [
        (1, 5, "C", None, None), (2, 7, "B", "Road", "Bikes"), (3, 8, "D", "Loose", None)]
    history = star.gold_dim_product(versions, subcategory, category, current_only=False).orderBy("product_key")
    assert [(r.product_key, r.product_name) for r in history.collect()] == [
        (1, "C"), (2, "gone"), (3, "A"), (4, "B"), (5, "D")]

    territory = spark.createDataFrame([(4, "T4", "US", "G"), (2, "T2", "FR", None)],
                                      "territory_id int, name string, country_region_code string, territory_group string")
    rows = star.gold_dim_territory(territory).orderBy("territory_key").collect()
    assert [(r.territory_key, r.territory_id, r.territory_name, r.group_name) for r in rows] == [
        (1, 2, "T2", None), (2, 4, "T4", "G")]

    headers = spark.createDataFrame([(dt.date(2023, 12, 30), dt.date(2024, 1, 9), None)],
                                    "order_date date, due_date date, ship_date date")
    days = {r.date_key: r for r in star.gold_dim_date(headers).collect()}
    assert len(days) == 365 + 366 and min(days) == 20230101 and max(days) == 20241231
    assert (days[20240229].quarter_name, days[20240229].month_name) == ("Q1", "February")
    assert star.gold_dim_date(headers.limit(0)).count() == 0
