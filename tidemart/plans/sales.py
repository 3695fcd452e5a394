"""Gold star tables and sales measures as jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import fulfilment, measures, star
from tidemart.plans.changes import order_header_upsert
from tidemart.plans.warehouse import Warehouse
from tidemart.session import cut_lineage

AS_OF_TIME = "2025-06-30 12:00:00"


def gold_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Current products with category names and a surrogate key."""
    return Warehouse.open(spark, root).gold_product


def gold_dim_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every product version with category names, keyed by (id, valid_from)."""
    w = Warehouse.open(spark, root)
    return star.gold_dim_product(w.dim_product, w.table("product_subcategory"), w.table("product_category"),
                                 current_only=False)


def gold_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Current customers with name, type label, main address and territory."""
    return Warehouse.open(spark, root).gold_customer


def gold_dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer version that has a main address."""
    w = Warehouse.open(spark, root)
    return star.gold_dim_customer_history(w.dim_customer, w.table("person"), w.table("customer_address"),
                                          w.table("address"), w.table("state_province"),
                                          w.table("sales_territory"))


def gold_dim_territory(spark: SparkSession, root: str) -> DataFrame:
    """Territories with a surrogate key."""
    return Warehouse.open(spark, root).gold_territory


def gold_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar over the whole years of all order, due and ship dates."""
    return Warehouse.open(spark, root).gold_date


def gold_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with surrogate keys."""
    return Warehouse.open(spark, root).gold_fact()


def gold_dropped_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Silver lines missing from the gold fact, with the reason."""
    return Warehouse.open(spark, root).dropped_lines()


def gold_silver_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order year: silver lines and totals against gold plus dropped."""
    w = Warehouse.open(spark, root)
    silver = (w.fact.groupBy(F.year("order_date").alias("order_year"))
              .agg(F.count("*").alias("silver_lines"), F.sum("line_total").cast("decimal(29,4)").alias("silver_total")))
    dates = w.gold_date.select(F.col("date_key").alias("order_date_key"), F.col("year").alias("order_year"))
    gold = (w.star.fact.join(dates, "order_date_key").groupBy("order_year")
            .agg(F.count("*").alias("gold_lines"), F.sum("line_total").cast("decimal(29,4)").alias("gold_total")))
    dropped = (w.dropped_lines().groupBy(F.year("order_date").alias("order_year"))
               .agg(F.count("*").alias("dropped_lines"),
                    F.sum("line_total").cast("decimal(29,4)").alias("dropped_total")))
    zero = F.lit(0).cast("decimal(29,4)")
    return (silver.join(gold, "order_year", "left").join(dropped, "order_year", "left")
            .select("order_year", "silver_lines", "silver_total",
                    F.coalesce("gold_lines", F.lit(0)).cast("bigint").alias("gold_lines"),
                    F.coalesce("gold_total", zero).alias("gold_total"),
                    F.coalesce("dropped_lines", F.lit(0)).cast("bigint").alias("dropped_lines"),
                    F.coalesce("dropped_total", zero).alias("dropped_total")))


def _measure(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Warehouse.open(spark, root).star)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


sales_by_category = _measure(measures.sales_by_category)
top_products_by_sales = _measure(measures.top_products_by_sales)
product_sales_share = _measure(measures.product_sales_share)
product_running_total = _measure(measures.product_running_total)
unique_customers_by_month = _measure(measures.unique_customers_by_month)
approx_unique_customers_by_month = _measure(measures.approx_unique_customers_by_month)
sales_per_customer_by_territory = _measure(measures.sales_per_customer_by_territory)
customer_sales_rank = _measure(measures.customer_sales_rank)
customer_value_segments = _measure(measures.customer_value_segments)
customer_segment_sizes = _measure(measures.customer_segment_sizes)
sales_by_state = _measure(measures.sales_by_state)
state_sales_share = _measure(measures.state_sales_share)
sales_moving_average_30d = _measure(measures.sales_moving_average_30d)
total_sales_by_month = _measure(measures.total_sales_by_month)
total_quantity_by_category = _measure(measures.total_quantity_by_category)
average_order_value_by_territory = _measure(measures.average_order_value_by_territory)
sales_month_to_date = _measure(measures.sales_month_to_date)
sales_year_to_date = _measure(measures.sales_year_to_date)
sales_previous_month = _measure(measures.sales_previous_month)
month_over_month_growth = _measure(measures.month_over_month_growth)
sales_previous_year = _measure(measures.sales_previous_year)
year_over_year_growth = _measure(measures.year_over_year_growth)
growth_color = _measure(measures.growth_color)
report_date_caption = _measure(measures.report_date_caption)


REPORT_CELL = ["country_region_name", "state_province_name", "category_name"]


def sales_report_page(spark: SparkSession, root: str, by: list[str] = REPORT_CELL, first_day: str = "2025-04-01",
                      last_day: str = "2025-06-30", filters: dict[str, list] | None = None) -> DataFrame:
    """Sales measures per cell for one selection; by default individual
    customers' second quarter of 2025, per state and category."""
    filters = {"customer_type": ["Individual"]} if filters is None else filters
    return measures.report_page(Warehouse.open(spark, root).star, by, first_day, last_day, filters)


def sales_trend_page(spark: SparkSession, root: str, by: list[str] | None = None, first_day: str = "2025-03-10",
                     last_day: str = "2025-05-20", filters: dict[str, list] | None = None) -> DataFrame:
    """To-date, earlier-period, growth and moving-average sales per cell and month for one
    selection; by default individual customers' sales per country in spring 2025."""
    filters = {"customer_type": ["Individual"]} if filters is None else filters
    page = measures.trend_page(Warehouse.open(spark, root).star, ["country_region_name"] if by is None else by,
                               first_day, last_day, filters)
    return page.drop("first_date", "last_date")


def customer_report_page(spark: SparkSession, root: str, first_day: str = "2025-04-01", last_day: str = "2025-06-30",
                         filters: dict[str, list] | None = None) -> DataFrame:
    """Sales, segment and rank of the selected customers; by default individual customers
    and what they spent on cycles in the second quarter of 2025."""
    filters = {"category_name": ["Cycles"], "customer_type": ["Individual"]} if filters is None else filters
    return measures.customer_page(Warehouse.open(spark, root).star, first_day, last_day, filters)


def unique_customers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buying customers per territory and month, quarter and year. Customers cannot
    be added up over periods, so all three come from one table of daily bitmaps."""
    by = ["territory_name"]
    daily = cut_lineage(measures.daily_customers(Warehouse.open(spark, root).star, by), "daily_customers")
    pages = [measures.unique_customers(daily, [*by, F.lit(unit).alias("period"), F.trunc("order_date", unit).alias("first_day")])
             for unit in ("month", "quarter", "year")]
    return pages[0].unionByName(pages[1]).unionByName(pages[2])


# Public holidays of every year, as (year, month, day) with no year.
HOLIDAYS = [(None, 1, 1), (None, 5, 1), (None, 12, 25), (None, 12, 26)]


def holiday_sales_effect(spark: SparkSession, root: str, holidays: DataFrame | None = None) -> DataFrame:
    """Sales of each holiday against the same weekday's usual sales. The calendar is
    written again with the given table of holidays, by default :data:`HOLIDAYS`."""
    w = Warehouse.open(spark, root)
    if holidays is None:
        holidays = spark.createDataFrame(HOLIDAYS, "year int, month int, day int")
    dates = cut_lineage(star.gold_dim_date(w.feed("order_header_cdc"), holidays), "gold_dim_date")
    return measures.holiday_sales_effect(replace(w.star, date=dates))


def gross_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin per month and product category at the cost valid on the order date."""
    w = Warehouse.open(spark, root)
    return measures.gross_margin_by_category(w.fact, w.dim_product, w.table("product_subcategory"),
                                             w.table("product_category"))


def order_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders received, shipped, open and overdue per territory and day."""
    return fulfilment.order_backlog_by_day(order_header_upsert(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that orders contain together, with their lift."""
    return measures.products_bought_together(Warehouse.open(spark, root).fact)


def sales_by_category_after_batch(spark: SparkSession, root: str, last_day: str = "2025-06-30") -> DataFrame:
    """Sales by category on the warehouse as it stood after ``last_day``'s
    batch; the fact meets only the product dimension."""
    w = Warehouse.open(spark, root, until=last_day)
    product = w.gold_product
    per_product = (w.fact.groupBy("product_id").agg(F.sum("line_total").alias("_s"))
                   .join(product.select("product_id", "category_name"), "product_id"))
    totals = per_product.groupBy("category_name").agg(F.sum("_s").cast("decimal(29,4)").alias("total_sales"))
    names = product.select("category_name").distinct()
    r = totals.withColumnRenamed("category_name", "_rk")
    return names.join(r, names["category_name"].eqNullSafe(r["_rk"]), "left").drop("_rk")


def sales_by_territory_as_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Sales per territory by the customer version valid on the order date,
    next to the attribution by the customer's current territory."""
    w = Warehouse.open(spark, root)
    versions = w.dim_customer.select("customer_id", "territory_id", "valid_from", "valid_to", "is_current")
    at = F.col("order_date").cast("timestamp_ntz")
    lines = w.fact.select("sales_order_detail_id", "customer_id", "order_date", "line_total")
    # Versions of one customer never overlap, so at most one matches each line.
    as_of = (lines.join(versions.select("customer_id", "territory_id", "valid_from", "valid_to"),
                        (lines["customer_id"] == versions["customer_id"])
                        & (versions["valid_from"] <= at) & (at < versions["valid_to"]), "left")
             .groupBy("territory_id")
             .agg(F.sum("line_total").cast("decimal(29,4)").alias("total_sales"),
                  F.count("*").alias("line_count")))
    current = versions.where("is_current").select("customer_id", F.col("territory_id").alias("current_tid"))
    by_current = (lines.join(current, "customer_id", "left").groupBy(F.col("current_tid").alias("territory_id"))
                  .agg(F.sum("line_total").cast("decimal(29,4)").alias("current_territory_sales")))
    a = as_of.withColumnRenamed("territory_id", "_a")
    c = by_current.withColumnRenamed("territory_id", "_c")
    joined = a.join(c, a["_a"].eqNullSafe(c["_c"]), "full")
    return joined.select(F.coalesce("_a", "_c").alias("territory_id"), "total_sales",
                         F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                         "current_territory_sales")


def product_versions_as_of(spark: SparkSession, root: str, at: str = AS_OF_TIME) -> DataFrame:
    """Each product's version valid at ``at``."""
    from tidemart.operators.scd2 import versions_as_of
    dim = Warehouse.open(spark, root).dim_product
    return versions_as_of(dim, at).select("product_id", "name", "color", "standard_cost", "list_price",
                                          "product_subcategory_id", "valid_from", "valid_to")
