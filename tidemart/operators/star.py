"""The gold star: denormalised dimensions with surrogate keys around a sales
fact that carries only surrogate keys and measures.

Lookups are joined without broadcast hints: Spark broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution re-plans with runtime sizes. Customers and people
grow with the data, so they are never forced into a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.ordering import global_row_number

MAIN_ADDRESS_TYPE = 2


def gold_dim_product(versions: DataFrame, subcategory: DataFrame, category: DataFrame,
                     current_only: bool = True, refresh_ts=None) -> DataFrame:
    """Products with subcategory and category names and a surrogate key.

    With ``current_only`` the rows are the current versions numbered by
    ``product_id``; otherwise every version, numbered by (``product_id``,
    ``valid_from``).
    """
    rows = versions.where(F.col("is_current")) if current_only else versions
    sub = subcategory.select("product_subcategory_id", F.col("name").alias("subcategory_name"),
                             "product_category_id")
    cat = category.select("product_category_id", F.col("name").alias("category_name"))
    joined = (rows.join(sub, "product_subcategory_id", "left")
              .join(cat, "product_category_id", "left"))
    order = ["product_id"] if current_only else ["product_id", "valid_from"]
    keyed = global_row_number(joined, order, "product_key")
    return keyed.select(
        "product_key", "product_id", F.col("name").alias("product_name"), "product_number", "color",
        "standard_cost", "list_price", "subcategory_name", "category_name", "product_category_id",
        "product_subcategory_id", "valid_from", "valid_to", "is_current",
        _load_ts(refresh_ts).alias("load_ts"))


def _load_ts(refresh_ts):
    if refresh_ts is None:
        return F.localtimestamp()
    return F.lit(refresh_ts).cast("timestamp_ntz")


def main_addresses(customer_address: DataFrame) -> DataFrame:
    """Each customer's main address: the lowest address id of type 2."""
    return (customer_address.where(F.col("address_type_id") == MAIN_ADDRESS_TYPE)
            .groupBy("customer_id").agg(F.min("address_id").alias("address_id")))


def _customer_attributes(rows: DataFrame, person: DataFrame, customer_address: DataFrame,
                         address: DataFrame, state_province: DataFrame, territory: DataFrame,
                         require_address: bool) -> DataFrame:
    people = person.select(F.col("business_entity_id").alias("person_id"), "first_name", "last_name")
    addr = address.select("address_id", "city", "state_province_id")
    states = state_province.select("state_province_id", F.col("name").alias("state_province_name"),
                                   "country_region_name")
    terr = territory.select("territory_id", F.col("name").alias("territory_name"))
    how = "inner" if require_address else "left"
    return (rows.join(people, "person_id", "left")
            .join(main_addresses(customer_address), "customer_id", how)
            .join(addr, "address_id", "left")
            .join(states, "state_province_id", "left")
            .join(terr, "territory_id", "left")
            .withColumn("full_name", F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                                              F.coalesce("last_name", F.lit(""))))
            .withColumn("customer_type", F.when(F.col("customer_type") == "I", "Individual")
                        .otherwise("Store")))


def gold_dim_customer(versions: DataFrame, person: DataFrame, customer_address: DataFrame,
                      address: DataFrame, state_province: DataFrame, territory: DataFrame,
                      refresh_ts=None) -> DataFrame:
    """Current customers with full name, type label, main address, state,
    country and territory name, numbered by ``customer_id``."""
    rows = _customer_attributes(versions.where(F.col("is_current")), person, customer_address, address,
                                state_province, territory, require_address=False)
    keyed = global_row_number(rows, ["customer_id"], "customer_key")
    return keyed.select("customer_key", "customer_id", "full_name", "account_number", "customer_type",
                        "city", "state_province_name", "country_region_name", "territory_id",
                        "territory_name", "valid_from", "valid_to", "is_current",
                        _load_ts(refresh_ts).alias("load_ts"))


def gold_dim_customer_history(versions: DataFrame, person: DataFrame, customer_address: DataFrame,
                              address: DataFrame, state_province: DataFrame,
                              territory: DataFrame) -> DataFrame:
    """Every customer version; customers without a main address are left out."""
    rows = _customer_attributes(versions, person, customer_address, address, state_province, territory,
                                require_address=True)
    return rows.select("customer_id", "full_name", "account_number", "customer_type", "city",
                       "state_province_name", "country_region_name", "territory_id", "territory_name",
                       "valid_from", "valid_to", "is_current")


def gold_dim_territory(territory: DataFrame, refresh_ts=None) -> DataFrame:
    """Territories numbered by ``territory_id``."""
    keyed = global_row_number(territory, ["territory_id"], "territory_key")
    return keyed.select("territory_key", "territory_id", F.col("name").alias("territory_name"),
                        "country_region_code", F.col("territory_group").alias("group_name"),
                        _load_ts(refresh_ts).alias("load_ts"))


def gold_dim_date(headers: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Calendar over whole years covering every order, due and ship date, with
    the ``holidays`` of :func:`calendar`."""
    span = headers.agg(F.least(F.min("order_date"), F.min("due_date"), F.min("ship_date")).alias("lo"),
                       F.greatest(F.max("order_date"), F.max("due_date"), F.max("ship_date")).alias("hi"))
    return calendar(span.select(F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("start"),
                                F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("end")), holidays)


def calendar(bounds: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """One row per date from ``start`` to ``end`` of the one-row ``bounds``.

    ``holidays`` is a table with ``year``, ``month`` and ``day``; a NULL year
    stands for every year. Without it no date is a holiday.
    """
    days = bounds.where(F.col("start").isNotNull()).select(
        F.explode(F.sequence("start", "end")).alias("date"))
    if holidays is None:
        days = days.withColumn("is_holiday", F.lit(False))
    else:
        free = holidays.select("year", "month", "day").distinct()
        on = ((F.month("date") == free["month"]) & (F.day("date") == free["day"])
              & F.coalesce(free["year"] == F.year("date"), free["year"].isNull()))
        marked = days.join(free, on, "left_semi").withColumn("_free", F.lit(True))
        days = days.join(marked, "date", "left").select("date", F.col("_free").isNotNull().alias("is_holiday"))
    dow = F.dayofweek("date")
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter_name"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        dow.alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
        "is_holiday",
    )


def gold_fact_sales(fact: DataFrame, product: DataFrame, customer: DataFrame, dates: DataFrame,
                    territory: DataFrame) -> DataFrame:
    """Swap natural keys for surrogate keys, all but ``fact_key``. Lines of products or customers
    without a current version, or with an order date outside the calendar,
    drop out."""
    p = product.select("product_id", "product_key")
    c = customer.select("customer_id", "customer_key")
    od = dates.select(F.col("date").alias("order_date"), F.col("date_key").alias("order_date_key"))
    sd = dates.select(F.col("date").alias("ship_date"), F.col("date_key").alias("ship_date_key"))
    t = territory.select("territory_id", "territory_key")
    return (fact.join(p, "product_id").join(c, "customer_id").join(od, "order_date")
            .join(sd, "ship_date", "left").join(t, "territory_id", "left")
            .select("sales_order_id", "sales_order_detail_id", "product_key", "customer_key",
                    "order_date_key", "ship_date_key", "territory_key",
                    F.col("order_qty").cast("int").alias("order_qty"), "unit_price",
                    "unit_price_discount", "line_total"))


def number_facts(rows: DataFrame) -> DataFrame:
    """Put ``fact_key`` before the star's fact rows. Numbering reads its input
    three times, so pass rows that are already written."""
    return global_row_number(rows, ["sales_order_detail_id"], "fact_key").select("fact_key", *rows.columns)


def dropped_sales_lines(fact: DataFrame, product: DataFrame, customer: DataFrame,
                        dates: DataFrame) -> DataFrame:
    """Silver lines that the gold fact leaves out, with the first reason."""
    p = product.select("product_id", F.lit(True).alias("_p"))
    c = customer.select("customer_id", F.lit(True).alias("_c"))
    d = dates.select(F.col("date").alias("order_date"), F.lit(True).alias("_d"))
    checked = fact.join(p, "product_id", "left").join(c, "customer_id", "left").join(d, "order_date", "left")
    reason = (F.when(F.col("_p").isNull(), "product not current")
              .when(F.col("_c").isNull(), "customer not current")
              .when(F.col("_d").isNull(), "order date outside calendar"))
    return (checked.select("sales_order_detail_id", "order_date", "line_total", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


@dataclass
class Star:
    """The gold star as DataFrames."""

    fact: DataFrame
    product: DataFrame
    customer: DataFrame
    territory: DataFrame
    date: DataFrame

    def sales(self) -> DataFrame:
        """Fact rows with the order date's calendar attributes."""
        d = self.date.select(F.col("date_key").alias("order_date_key"), F.col("date").alias("order_date"),
                             "year", "month")
        return self.fact.join(d, "order_date_key")
