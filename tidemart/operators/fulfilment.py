"""Orders received, shipped, open and overdue on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.spans import running

VALUE_TYPE = "decimal(29,4)"


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """One row per territory, NULL included, and date between the first and last order date.

    An order is open from its order date until the day it ships, and overdue on the
    open days after its due date. Each order gives at most three dated changes, summed
    per territory and day before the running totals, so the cost does not depend on
    how long orders stay open.
    """
    ordered, shipped = F.col("order_date"), F.col("ship_date")
    late_from = F.greatest(ordered, F.date_add("due_date", 1))
    opens = shipped.isNull() | (shipped > ordered)
    late = F.coalesce(opens & (shipped.isNull() | (shipped > late_from)), F.lit(False))
    value = F.coalesce("sub_total", F.lit(0)).cast(VALUE_TYPE)

    def change(day, received=0, ships=0, opened=0, overdue=0):
        opened = F.lit(opened)
        return F.struct(day.alias("day"), F.lit(received).alias("received"), F.lit(ships).alias("shipped"),
                        F.when(opens, opened).otherwise(0).alias("open"),
                        F.when(opens, (opened * value).cast(VALUE_TYPE)).otherwise(F.lit(0).cast(VALUE_TYPE)).alias("value"),
                        F.when(late, F.lit(overdue)).otherwise(0).alias("overdue"), F.lit(False).alias("shown"))

    changes = orders.where(ordered.isNotNull()).select("territory_id", F.inline(F.array(
        change(ordered, received=1, opened=1), change(shipped, ships=1, opened=-1, overdue=-1),
        change(F.when(late, late_from), overdue=1)))).where(F.col("day").isNotNull())

    # One row per territory and date; the span is taken over the territories' own spans.
    all_territories = Window.partitionBy()
    dates = (orders.groupBy("territory_id").agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
             .select("territory_id", F.min("lo").over(all_territories).alias("lo"),
                     F.max("hi").over(all_territories).alias("hi"))
             .select("territory_id", F.explode(F.sequence("lo", "hi")).alias("day"), F.lit(True).alias("shown")))
    daily = (changes.unionByName(dates, allowMissingColumns=True).groupBy("territory_id", "day")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("received", "shipped", "open", "value", "overdue")],
                  F.bool_or("shown").alias("shown")))
    so_far = running(["territory_id"])
    return (daily.select(F.col("day").alias("date"), "territory_id", F.col("received").alias("orders_received"),
                         F.col("shipped").alias("orders_shipped"), F.sum("open").over(so_far).alias("open_orders"),
                         F.sum("value").over(so_far).cast(VALUE_TYPE).alias("open_value"),
                         F.sum("overdue").over(so_far).alias("overdue_orders"), "shown")
            .where("shown").drop("shown"))
