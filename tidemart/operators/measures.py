"""Sales measures over the gold star.

Every measure aggregates the fact first (partial aggregation before any
shuffle) and joins dimensions to the aggregated rows where it can. Shares
and ranks that must ignore some filters compute their denominators or
orderings before those filters apply. Whole-table orderings use the bucketed
helpers in :mod:`tidemart.functions.ordering`, never a single-task window
over fact-sized data; windows over the calendar are bounded by its number
of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.ordering import global_dense_rank, global_running_sum
from tidemart.operators.star import Star

SUM_TYPE = "decimal(29,4)"

# Customer value segments: lower bound of total sales for each label, highest first.
SEGMENTS = [("High Value", 10000), ("Medium Value", 5000), ("Low Value", 1000)]
AT_RISK = "At Risk"

TOP_PRODUCTS = 10
MOVING_AVERAGE_DAYS = 30


def _sum(col: str | Column = "line_total") -> Column:
    return F.sum(col).cast(SUM_TYPE)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is NULL or 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _with_grand_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Attach the total of ``value`` over all rows: a one-row aggregate joined
    on a constant key (a broadcast of exactly one row)."""
    total = df.agg(F.sum(value).alias(name)).withColumn("_all", F.lit(1))
    return df.withColumn("_all", F.lit(1)).join(F.broadcast(total), "_all").drop("_all")


def _null_safe_left(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where NULL matches NULL."""
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), "left").drop("_rk")


def total_sales_by_month(star: Star) -> DataFrame:
    return (star.sales().groupBy("year", "month")
            .agg(_sum().alias("total_sales"), F.count("*").alias("line_count")))


def _sales_by_product(star: Star) -> DataFrame:
    return star.fact.groupBy("product_key").agg(F.sum("line_total").alias("_s"),
                                                F.sum("order_qty").alias("_q"))


def sales_by_category(star: Star) -> DataFrame:
    """Every category name of the product dimension, NULL included."""
    per_product = _sales_by_product(star).join(star.product.select("product_key", "category_name"), "product_key")
    totals = per_product.groupBy("category_name").agg(_sum("_s").alias("total_sales"))
    names = star.product.select("category_name").distinct()
    return _null_safe_left(names, totals, "category_name")


def total_quantity_by_category(star: Star) -> DataFrame:
    per_product = _sales_by_product(star).join(star.product.select("product_key", "category_name"), "product_key")
    return per_product.groupBy("category_name").agg(F.sum("_q").cast("bigint").alias("total_quantity"))


def _sales_by_name(star: Star, fact: DataFrame | None = None) -> DataFrame:
    fact = star.fact if fact is None else fact
    per_product = fact.groupBy("product_key").agg(F.sum("line_total").alias("_s"))
    return (per_product.join(star.product.select("product_key", "product_name"), "product_key")
            .groupBy("product_name").agg(_sum("_s").alias("total_sales")))


def top_products_by_sales(star: Star, n: int = TOP_PRODUCTS) -> DataFrame:
    """Names ranked by sales; every name tied at the cut is kept. The rank
    filter lets Spark keep only each partition's top rows before the final
    single-partition step."""
    by_name = _sales_by_name(star)
    rank = F.rank().over(Window.orderBy(F.col("total_sales").desc()))
    return by_name.withColumn("sales_rank", rank.cast("int")).where(F.col("sales_rank") <= n)


def product_sales_share(star: Star, year: int = 2025) -> DataFrame:
    """Each name's share of the year's sales of all products."""
    dates = star.date.where(F.col("year") == year).select(F.col("date_key").alias("order_date_key"))
    in_year = star.fact.join(dates, "order_date_key", "left_semi")
    by_name = _sales_by_name(star, in_year)
    return (_with_grand_total(by_name, "total_sales", "_all_sales")
            .select("product_name", "total_sales", _ratio(F.col("total_sales"), F.col("_all_sales")).alias("share")))


def product_running_total(star: Star) -> DataFrame:
    """Running sales over names in code-point order, equal names together."""
    names = star.product.select("product_name").distinct()
    by_name = names.join(_sales_by_name(star), "product_name", "left")
    return global_running_sum(by_name, "product_name", "total_sales", "running_total").select(
        "product_name", "running_total")


def unique_customers_by_month(star: Star) -> DataFrame:
    return (star.sales().groupBy("year", "month")
            .agg(F.count_distinct("customer_key").alias("unique_customers")))


def approx_unique_customers_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate; ``rsd`` 0.01 keeps errors well inside 5%."""
    return (star.sales().groupBy("year", "month")
            .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("unique_customers_approx")))


def _with_territory(star: Star) -> DataFrame:
    t = star.territory.select("territory_key", "territory_name")
    return star.fact.join(t, "territory_key", "left")


def sales_per_customer_by_territory(star: Star) -> DataFrame:
    return (_with_territory(star).groupBy("territory_name")
            .agg(_sum().alias("total_sales"), F.count_distinct("customer_key").alias("unique_customers"))
            .withColumn("sales_per_customer", _ratio(F.col("total_sales"), F.col("unique_customers"))))


def average_order_value_by_territory(star: Star) -> DataFrame:
    orders = (_with_territory(star).groupBy("territory_name", "sales_order_id")
              .agg(F.sum("line_total").alias("_order_total")))
    return (orders.groupBy("territory_name")
            .agg(F.count("*").alias("order_count"),
                 F.avg("_order_total").cast("double").alias("average_order_value")))


def _sales_by_customer(star: Star) -> DataFrame:
    per_customer = star.fact.groupBy("customer_key").agg(_sum().alias("total_sales"))
    return star.customer.select("customer_key", "customer_id").join(per_customer, "customer_key", "left")


def customer_sales_rank(star: Star) -> DataFrame:
    """Dense rank of every customer, customers without sales at 0."""
    totals = _sales_by_customer(star).withColumn(
        "total_sales", F.coalesce(F.col("total_sales"), F.lit(0).cast(SUM_TYPE)))
    return global_dense_rank(totals, "total_sales", "sales_rank").select(
        "customer_key", "customer_id", "total_sales", "sales_rank")


def segment_of(total: Column) -> Column:
    """Segment label of a customer's total sales; NULL is At Risk."""
    expr = None
    for label, low in SEGMENTS:
        expr = (F.when(total >= low, label) if expr is None else expr.when(total >= low, label))
    return expr.otherwise(AT_RISK)


def customer_value_segments(star: Star) -> DataFrame:
    return _sales_by_customer(star).withColumn("segment", segment_of(F.col("total_sales")))


def customer_segment_sizes(star: Star) -> DataFrame:
    return (customer_value_segments(star).groupBy("segment")
            .agg(F.count("*").alias("customers"),
                 F.coalesce(F.sum("total_sales"), F.lit(0)).cast(SUM_TYPE).alias("total_sales")))


def _sales_by_customer_attr(star: Star, *attrs: str) -> DataFrame:
    per_customer = star.fact.groupBy("customer_key").agg(F.sum("line_total").alias("_s"))
    return (per_customer.join(star.customer.select("customer_key", *attrs), "customer_key")
            .groupBy(*attrs).agg(_sum("_s").alias("total_sales")))


def sales_by_state(star: Star) -> DataFrame:
    names = star.customer.select("state_province_name").distinct()
    return _null_safe_left(names, _sales_by_customer_attr(star, "state_province_name"), "state_province_name")


def state_sales_share(star: Star) -> DataFrame:
    """Share of each state in its country; only the state leaves the denominator."""
    pairs = _sales_by_customer_attr(star, "country_region_name", "state_province_name")
    country = F.sum("total_sales").over(Window.partitionBy("country_region_name"))
    return pairs.withColumn("share", _ratio(F.col("total_sales"), country))


def _daily_sales(star: Star) -> DataFrame:
    per_day = star.fact.groupBy("order_date_key").agg(F.sum("line_total").alias("daily_sales"))
    return star.date.join(per_day.withColumnRenamed("order_date_key", "date_key"), "date_key", "left")


def sales_moving_average_30d(star: Star, days: int = MOVING_AVERAGE_DAYS) -> DataFrame:
    """Mean of the daily sales of the trailing ``days`` days with sales."""
    trailing = Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return _daily_sales(star).select("date", F.avg("daily_sales").over(trailing).cast("double").alias("moving_average"))


def sales_month_to_date(star: Star) -> DataFrame:
    mtd = Window.partitionBy("year", "month").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return _daily_sales(star).select("date", F.sum("daily_sales").over(mtd).cast(SUM_TYPE).alias("sales_mtd"))


def monthly_sales(star: Star) -> DataFrame:
    """One row per calendar month: its first day and its sales (NULL if none)."""
    months = star.date.select("year", "month").distinct()
    per_month = (star.sales().groupBy("year", "month").agg(_sum().alias("total_sales")))
    return (months.join(per_month, ["year", "month"], "left")
            .withColumn("month_start", F.make_date("year", "month", F.lit(1))))


def sales_year_to_date(star: Star) -> DataFrame:
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_sales(star).select("year", "month", F.sum("total_sales").over(ytd).cast(SUM_TYPE).alias("sales_ytd"))


def _shifted(star: Star, months_back: int, name: str) -> DataFrame:
    m = monthly_sales(star)
    earlier = m.select(F.add_months("month_start", months_back).alias("month_start"),
                       F.col("total_sales").alias(name))
    return m.join(earlier, "month_start", "left")


def sales_previous_month(star: Star) -> DataFrame:
    return _shifted(star, 1, "sales_previous_month").select("year", "month", "total_sales", "sales_previous_month")


def sales_previous_year(star: Star) -> DataFrame:
    return _shifted(star, 12, "sales_previous_year").select("year", "month", "total_sales", "sales_previous_year")


def growth(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev with a blank cur read as 0; NULL when prev is NULL or 0."""
    return _ratio(F.coalesce(cur, F.lit(0)) - prev, prev)


def month_over_month_growth(star: Star) -> DataFrame:
    return _shifted(star, 1, "_prev").select("year", "month", growth(F.col("total_sales"), F.col("_prev")).alias("mom_growth"))


def year_over_year_growth(star: Star) -> DataFrame:
    return _shifted(star, 12, "_prev").select("year", "month", growth(F.col("total_sales"), F.col("_prev")).alias("yoy_growth"))


def growth_color(star: Star) -> DataFrame:
    g = year_over_year_growth(star)
    return g.select("year", "month", F.when(F.col("yoy_growth") > 0, "Green").otherwise("Red").alias("growth_color"))


def report_date_caption(star: Star) -> DataFrame:
    """'Sales Report: first to last' calendar date, one selection per year."""
    return (star.date.groupBy("year").agg(F.min("date").alias("first"), F.max("date").alias("last"))
            .select("year", F.concat(F.lit("Sales Report: "), F.date_format("first", "yyyy-MM-dd"),
                                     F.lit(" to "), F.date_format("last", "yyyy-MM-dd")).alias("caption")))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Every pair of products that an order contains together, with its lift:
    how much more often than chance. Orders meet themselves in a shuffle join
    on the order, so a large order is split like any skewed key."""
    bought = fact.select("sales_order_id", "product_id").distinct()
    pairs = (bought.withColumnRenamed("product_id", "product_a")
             .join(bought.withColumnRenamed("product_id", "product_b"), "sales_order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = bought.agg(F.count_distinct("sales_order_id").alias("_orders")).withColumn("_all", F.lit(1))
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .withColumn("_all", F.lit(1)).join(F.broadcast(total), "_all")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    _ratio(F.col("orders_together") * F.col("_orders"),
                           F.col("orders_a") * F.col("orders_b")).alias("lift")))


def _with_attributes(star: Star, columns: list[str]) -> DataFrame:
    """Fact rows with ``order_date`` and the named dimension columns; only the
    dimensions that hold one of them are joined."""
    rows = star.fact.join(star.date.select(F.col("date_key").alias("order_date_key"), F.col("date").alias("order_date"),
                                           *[c for c in columns if c in star.date.columns]), "order_date_key")
    missing = [c for c in columns if c not in rows.columns]
    for dim, key, how in ((star.product, "product_key", "inner"), (star.customer, "customer_key", "inner"),
                          (star.territory, "territory_key", "left")):
        found = [c for c in missing if c in dim.columns]
        if found:
            rows = rows.join(dim.select(key, *found), key, how)
            missing = [c for c in missing if c not in found]
    if missing:
        raise ValueError(f"no column of the star is named {missing}")
    return rows


def selected(filters: dict[str, list], columns=None) -> Column:
    """True where all ``columns`` (by default all that are filtered) hold a selected
    value. Texts compare exactly, and None selects NULL."""
    out = F.lit(True)
    for c in filters if columns is None else columns:
        named = [v for v in filters[c] if v is not None]
        hit = F.coalesce(F.col(c).isin(named), F.lit(False)) if named else F.lit(False)
        out = out & (hit | F.col(c).isNull() if None in filters[c] else hit)
    return out


def report_page(star: Star, by: list[str], first_day: str, last_day: str,
                filters: dict[str, list] | None = None) -> DataFrame:
    """Sales measures per cell of the columns ``by`` for one selection.

    ``filters`` maps columns of the star to their selected values (None selects
    NULL). Each measure drops the filters that its definition drops: the
    previous year moves the dates back by a year, ``product_share`` divides by
    the sales of all products, and ``state_share`` by those of all states.
    Cells without rows in the selection or its previous year are left out.
    """
    filters = filters or {}
    rows = _with_attributes(star, list(dict.fromkeys([*by, *filters])))

    of_product = [c for c in filters if c in star.product.columns]
    of_state = [c for c in filters if c == "state_province_name"]
    rest = [c for c in filters if c not in of_product + of_state]
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    day = F.col("order_date")
    now = day.between(first, last)
    year_ago = day.between(F.add_months(first, -12), F.add_months(last, -12))
    rows = (rows.where((now | year_ago) & selected(filters, rest))
            .withColumns({"_now": now, "_ago": year_ago, "_p": selected(filters, of_product), "_s": selected(filters, of_state)}))
    hit = F.col("_now") & F.col("_p") & F.col("_s")

    def total(condition: Column) -> Column:
        return _sum(F.when(condition, F.col("line_total")))

    cells = rows.groupBy(*by).agg(
        total(hit).alias("total_sales"),
        F.count_distinct(F.when(hit, F.col("sales_order_id"))).alias("order_count"),
        F.count_distinct(F.when(hit, F.col("customer_key"))).alias("unique_customers"),
        total(F.col("_ago") & F.col("_p") & F.col("_s")).alias("sales_previous_year"),
        total(F.col("_now") & F.col("_s")).alias("_any_product"),
        total(F.col("_now") & F.col("_p")).alias("_any_state"),
        F.bool_or(F.col("_p") & F.col("_s")).alias("_kept"))
    all_products = Window.partitionBy(*[c for c in by if c not in star.product.columns])
    all_states = Window.partitionBy(*[c for c in by if c != "state_province_name"])
    sales = F.col("total_sales")
    return (cells.withColumns({"_any_product": F.sum("_any_product").over(all_products),
                               "_any_state": F.sum("_any_state").over(all_states)})
            .where("_kept")
            .select(*by, "total_sales", "order_count", "unique_customers",
                    _ratio(sales, F.col("order_count")).alias("average_order_value"), "sales_previous_year",
                    growth(sales, F.col("sales_previous_year")).alias("yoy_growth"),
                    _ratio(sales, F.col("_any_product")).alias("product_share"),
                    _ratio(sales, F.col("_any_state")).alias("state_share")))


def _cells(star: Star, by: list[str], filters: dict[str, list], rows: DataFrame) -> DataFrame:
    """The cells of a page: where one dimension holds all columns of ``by``, its
    selected rows give them, with or without sales; else the rows with sales do."""
    for dim in (star.product, star.customer, star.territory):
        if by and set(by) <= set(dim.columns):
            return dim.where(selected(filters, [c for c in filters if c in dim.columns])).select(*by).distinct()
    return rows.select(*by).distinct()


def trend_page(star: Star, by: list[str], first_day: str, last_day: str, filters: dict[str, list] | None = None,
               each: str = "month") -> DataFrame:
    """Period measures per cell of the columns ``by`` and selected month (or day, or year).

    ``filters`` holds for every measure, while only ``total_sales`` is limited to the
    selected dates: to-date, earlier-period and moving-average sales also read the days
    before them. ``first_date`` and ``last_date`` are a period's selected dates.
    ``sales_mtd`` and ``sales_ytd`` end on the last one, ``sales_previous_month`` is that of
    the whole month before it, and ``sales_previous_year`` that of the same dates a year
    earlier. Sums and means over days without sales are NULL.

    Sales become one running total per cell and day with sales, so each measure is the
    difference of two of its values, for any number of periods.
    """
    filters = filters or {}
    rows = _with_attributes(star, list(dict.fromkeys([*by, *filters]))).where(selected(filters))
    daily = rows.groupBy(*by, "order_date").agg(F.sum("line_total").alias("sales"))
    so_far = Window.partitionBy(*by).orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = (daily.select(*by, F.struct(F.col("order_date").alias("day"), F.sum("sales").over(so_far).cast(SUM_TYPE).alias("sales"),
                                         F.count("*").over(so_far).alias("days")).alias("total"))
              .groupBy(*by).agg(F.array_sort(F.collect_list("total")).alias("totals")))

    calendar = star.date.where(F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    periods = (calendar.groupBy(F.trunc("date", each) if each != "day" else F.col("date"))
               .agg(F.min("date").alias("first"), F.max("date").alias("last"))
               .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("periods")))  # one row
    cells = _cells(star, by, filters, rows)
    on = F.lit(True)
    held = totals.select(*[F.col(c).alias(f"_{c}") for c in by], "totals")
    for c in by:
        on = on & F.col(c).eqNullSafe(F.col(f"_{c}"))
    cells = cells.join(held, on, "left") if by else totals
    cells = cells.withColumn("_all", F.lit(1)).join(F.broadcast(periods.withColumn("_all", F.lit(1))), "_all")

    def until(day: Column) -> Column:
        return F.try_element_at(F.filter("totals", lambda t: t["day"] <= day), F.lit(-1))

    def between(first: Column, last: Column, part: str = "sales") -> Column:
        upper, lower = until(last), until(F.date_sub(first, 1))
        change = lambda name: upper[name] - F.coalesce(lower[name], F.lit(0))
        return F.when(change("days") > 0, change(part))

    first, last = F.col("p")["first"], F.col("p")["last"]
    month, year = F.trunc(last, "month"), F.trunc(last, "year")
    measured = (cells.select(*by, F.coalesce("totals", F.array().cast(totals.schema["totals"].dataType)).alias("totals"),
                             F.explode("periods").alias("p"))
                .select(*by, F.year(last).alias("year"), F.month(last).alias("month"), first.alias("first_date"),
                        last.alias("last_date"), between(first, last).cast(SUM_TYPE).alias("total_sales"),
                        between(month, last).cast(SUM_TYPE).alias("sales_mtd"),
                        between(year, last).cast(SUM_TYPE).alias("sales_ytd"),
                        between(F.add_months(month, -1), F.date_sub(month, 1)).cast(SUM_TYPE).alias("sales_previous_month"),
                        between(F.add_months(first, -12), F.add_months(last, -12)).cast(SUM_TYPE).alias("sales_previous_year"),
                        _ratio(between(F.date_sub(last, MOVING_AVERAGE_DAYS - 1), last),
                               between(F.date_sub(last, MOVING_AVERAGE_DAYS - 1), last, "days")).alias("moving_average")))
    sales = F.col("total_sales")
    return measured.select(
        *by, "year", "month", "first_date", "last_date", "total_sales", "sales_mtd", "sales_ytd", "sales_previous_month",
        growth(sales, F.col("sales_previous_month")).alias("mom_growth"), "sales_previous_year",
        growth(sales, F.col("sales_previous_year")).alias("yoy_growth"), "moving_average")


def customer_page(star: Star, first_day: str, last_day: str, filters: dict[str, list] | None = None) -> DataFrame:
    """Sales, value segment and rank of each selected customer.

    ``filters`` maps columns of the star to their selected values. Those of the customer
    dimension choose the rows; the rank drops them and compares with all customers, of
    whom those without sales count as 0. Equal totals share a rank.
    """
    filters = filters or {}
    of_customer = [c for c in filters if c in star.customer.columns]
    rest = [c for c in filters if c not in of_customer]
    rows = _with_attributes(star, rest).where(
        F.col("order_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")) & selected(filters, rest))
    totals = rows.groupBy("customer_key").agg(_sum().alias("total_sales"), F.count_distinct("sales_order_id").alias("order_count"))
    everyone = (star.customer.join(totals, "customer_key", "left")
                .withColumn("_ranked", F.coalesce("total_sales", F.lit(0).cast(SUM_TYPE))))
    return (global_dense_rank(everyone, "_ranked", "sales_rank").where(selected(filters, of_customer))
            .select("customer_key", "customer_id", "full_name", "total_sales", F.coalesce("order_count", F.lit(0)).alias("order_count"),
                    F.col("sales_rank").cast("long").alias("sales_rank"), segment_of(F.col("total_sales")).alias("segment")))


def daily_customers(star: Star, by: list[str], filters: dict[str, list] | None = None) -> DataFrame:
    """The buying customers of each cell and day as exact bitmaps, one for every 32,768
    customer keys. Stored once, they answer :func:`unique_customers` for any dates."""
    filters = filters or {}
    rows = _with_attributes(star, list(dict.fromkeys([*by, *filters]))).where(selected(filters))
    return (rows.groupBy(*by, "order_date", F.bitmap_bucket_number("customer_key").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("customers")))


def unique_customers(daily: DataFrame, by: list[str | Column], first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Distinct customers per ``by`` over a range of days, from :func:`daily_customers`."""
    if first_day is not None:
        daily = daily.where(F.col("order_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        daily = daily.where(F.col("order_date") <= F.lit(last_day).cast("date"))
    merged = daily.groupBy(*by, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    names = [c for c in merged.columns if c not in ("bucket", "n")]
    return merged.groupBy(*names).agg(F.sum("n").alias("unique_customers"))


def holiday_sales_effect(star: Star) -> DataFrame:
    """Each holiday's sales against the mean of the same weekday up to four weeks
    before and after, from the first to the last day with sales.

    Other holidays and days outside the span are left out of the mean; a day without
    sales counts as 0. All rows here are calendar days.
    """
    everything = Window.partitionBy()
    sold = F.when(F.col("daily_sales").isNotNull(), F.col("date"))
    days = (_daily_sales(star)
            .select("date", "day_name", "is_holiday", F.coalesce("daily_sales", F.lit(0)).cast(SUM_TYPE).alias("total_sales"),
                    F.min(sold).over(everything).alias("_first"), F.max(sold).over(everything).alias("_last"))
            .where(F.col("date").between(F.col("_first"), F.col("_last"))))
    weeks = F.explode(F.array(*[F.lit(7 * w) for w in (-4, -3, -2, -1, 1, 2, 3, 4)]))
    near = (days.where("is_holiday").select(F.col("date").alias("holiday"), weeks.alias("_shift"))
            .select("holiday", F.date_add("holiday", F.col("_shift")).alias("date")))
    usual = (near.join(days.where("not is_holiday").select("date", "total_sales"), "date").groupBy("holiday")
             .agg((F.sum("total_sales").cast("double") / F.count("*")).alias("usual_sales"))
             .withColumnRenamed("holiday", "date"))
    return (days.where("is_holiday").join(usual, "date", "left")
            .select("date", "day_name", "total_sales", "usual_sales",
                    (_ratio(F.col("total_sales"), F.col("usual_sales")) - 1).alias("effect")))


def gross_margin_by_category(fact: DataFrame, products: DataFrame, subcategory: DataFrame,
                             category: DataFrame) -> DataFrame:
    """Sales, cost and margin per month and category, each line at the standard cost of the
    product version valid when its order date began.

    Lines are first added up per product and day, so a product that most orders hold costs
    one row a day in the join. Lines without a version have neither cost nor category.
    """
    sold = (fact.groupBy("product_id", "order_date")
            .agg(F.sum("line_total").alias("sales"), F.sum("order_qty").alias("quantity"), F.count("*").alias("lines")))
    groups = (subcategory.select("product_subcategory_id", "product_category_id")
              .join(category.select("product_category_id", F.col("name").alias("category_name")), "product_category_id")
              .select("product_subcategory_id", "category_name"))
    versions = (products.select(F.col("product_id").alias("_id"), "product_subcategory_id", "standard_cost",
                                "valid_from", "valid_to")
                .join(groups, "product_subcategory_id", "left"))
    begins = F.col("order_date").cast("timestamp_ntz")
    valid = (F.col("product_id") == F.col("_id")) & (F.col("valid_from") <= begins) & (begins < F.col("valid_to"))
    costed = F.col("standard_cost").isNotNull()
    cells = (sold.join(versions, valid, "left")
             .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "category_name")
             .agg(_sum("sales").alias("total_sales"), _sum(F.col("quantity") * F.col("standard_cost")).alias("total_cost"),
                  _sum(F.when(costed, F.col("sales"))).alias("_costed"),
                  F.sum(F.when(costed, 0).otherwise(F.col("lines"))).alias("lines_without_cost")))
    margin = (F.col("_costed") - F.col("total_cost")).cast(SUM_TYPE)
    return cells.select("year", "month", "category_name", "total_sales", "total_cost", margin.alias("gross_margin"),
                        _ratio(margin, F.col("_costed")).alias("margin_rate"), "lines_without_cost")
