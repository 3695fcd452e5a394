"""Declared schemas of the change feeds, lookups and run records, plus the
per-feed configuration (key, tracked columns) that drives staging and merges.

Amounts are ``decimal(19,4)`` and never doubles; timestamps are
``timestamp_ntz``; log positions are 10-byte binaries compared as unsigned
bytes, which is how Spark orders ``BinaryType``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()

CDC_COLUMNS = [
    T.StructField("cdc_lsn", T.BinaryType()),
    T.StructField("cdc_seq", T.BinaryType()),
    T.StructField("cdc_op", T.IntegerType()),
]


def _feed(*business: T.StructField) -> T.StructType:
    return T.StructType(CDC_COLUMNS + list(business) + [T.StructField("ingest_ts", TS)])


PRODUCT_CDC = _feed(
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("standard_cost", MONEY),
    T.StructField("list_price", MONEY),
    T.StructField("product_subcategory_id", T.IntegerType()),
    T.StructField("product_model_id", T.IntegerType()),
    T.StructField("sell_start_date", T.DateType()),
    T.StructField("sell_end_date", T.DateType()),
    T.StructField("discontinued_date", T.DateType()),
)

CUSTOMER_CDC = _feed(
    T.StructField("customer_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("territory_id", T.IntegerType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("customer_type", T.StringType()),
)

ORDER_HEADER_CDC = _feed(
    T.StructField("sales_order_id", T.LongType()),
    T.StructField("revision_number", T.ShortType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("status", T.ShortType()),
    T.StructField("online_order_flag", T.BooleanType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("territory_id", T.IntegerType()),
    T.StructField("sub_total", MONEY),
    T.StructField("tax_amt", MONEY),
    T.StructField("freight", MONEY),
    T.StructField("total_due", MONEY),
)

ORDER_DETAIL_CDC = _feed(
    T.StructField("sales_order_detail_id", T.LongType()),
    T.StructField("sales_order_id", T.LongType()),
    T.StructField("order_qty", T.ShortType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("unit_price_discount", MONEY),
    T.StructField("line_total", MONEY),
)

PRODUCT_CATEGORY = T.StructType([
    T.StructField("product_category_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("modified_date", TS),
])

PRODUCT_SUBCATEGORY = T.StructType([
    T.StructField("product_subcategory_id", T.IntegerType()),
    T.StructField("product_category_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("modified_date", TS),
])

PERSON = T.StructType([
    T.StructField("business_entity_id", T.LongType()),
    T.StructField("person_type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("middle_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email_promotion", T.IntegerType()),
    T.StructField("modified_date", TS),
])

CUSTOMER_ADDRESS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("address_id", T.LongType()),
    T.StructField("address_type_id", T.IntegerType()),
    T.StructField("modified_date", TS),
])

ADDRESS = T.StructType([
    T.StructField("address_id", T.LongType()),
    T.StructField("address_line1", T.StringType()),
    T.StructField("address_line2", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_province_id", T.IntegerType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("modified_date", TS),
])

STATE_PROVINCE = T.StructType([
    T.StructField("state_province_id", T.IntegerType()),
    T.StructField("state_province_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country_region_code", T.StringType()),
    T.StructField("country_region_name", T.StringType()),
    T.StructField("territory_id", T.IntegerType()),
    T.StructField("modified_date", TS),
])

SALES_TERRITORY = T.StructType([
    T.StructField("territory_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("country_region_code", T.StringType()),
    T.StructField("territory_group", T.StringType()),
    T.StructField("modified_date", TS),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("run_start", TS),
    T.StructField("run_end", TS),
    T.StructField("last_updated", TS),
    T.StructField("trigger_type", T.StringType()),
])

RUN_BATCHES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "product_cdc": PRODUCT_CDC,
    "customer_cdc": CUSTOMER_CDC,
    "order_header_cdc": ORDER_HEADER_CDC,
    "order_detail_cdc": ORDER_DETAIL_CDC,
    "product_category": PRODUCT_CATEGORY,
    "product_subcategory": PRODUCT_SUBCATEGORY,
    "person": PERSON,
    "customer_address": CUSTOMER_ADDRESS,
    "address": ADDRESS,
    "state_province": STATE_PROVINCE,
    "sales_territory": SALES_TERRITORY,
    "job_runs": JOB_RUNS,
    "run_batches": RUN_BATCHES,
}


@dataclass(frozen=True)
class TableSpec:
    """How one change feed is staged and merged.

    ``tracked`` lists the columns whose change opens a new Type 2 version,
    each with the value a NULL reads as when images are compared.
    ``hashed`` lists the columns of the staging row hash, in order.
    """

    name: str
    key: str
    schema: T.StructType
    kind: str  # "dimension" or "fact"
    tracked: tuple[tuple[str, object], ...] = ()
    hashed: tuple[str, ...] = ()
    stage_ops: tuple[int, ...] = (2, 4)
    process_name: str = ""
    silver_table: str = ""

    @property
    def columns(self) -> list[str]:
        """Business columns of the feed, key first."""
        skip = {"cdc_lsn", "cdc_seq", "cdc_op", "ingest_ts"}
        return [f.name for f in self.schema.fields if f.name not in skip]


PRODUCT = TableSpec(
    name="product_cdc",
    key="product_id",
    schema=PRODUCT_CDC,
    kind="dimension",
    tracked=(("name", ""), ("list_price", 0), ("standard_cost", 0), ("color", ""),
             ("product_subcategory_id", -1)),
    hashed=("name", "list_price", "standard_cost", "color"),
    process_name="silver.merge_dim_product",
    silver_table="silver.dim_product",
)

CUSTOMER = TableSpec(
    name="customer_cdc",
    key="customer_id",
    schema=CUSTOMER_CDC,
    kind="dimension",
    tracked=(("territory_id", -1), ("customer_type", ""), ("account_number", "")),
    hashed=("customer_type", "territory_id"),
    process_name="silver.merge_dim_customer",
    silver_table="silver.dim_customer",
)

ORDER_HEADER = TableSpec(
    name="order_header_cdc",
    key="sales_order_id",
    schema=ORDER_HEADER_CDC,
    kind="fact",
    stage_ops=(1, 2, 4),
)

ORDER_DETAIL = TableSpec(
    name="order_detail_cdc",
    key="sales_order_detail_id",
    schema=ORDER_DETAIL_CDC,
    kind="fact",
    stage_ops=(2,),
    process_name="silver.load_fact_sales_order",
    silver_table="silver.fact_sales_order",
)

FEEDS: dict[str, TableSpec] = {s.name: s for s in (PRODUCT, CUSTOMER, ORDER_HEADER, ORDER_DETAIL)}
