"""Silver jobs over a folder of raw tables: the replayed dimensions and fact,
their audit rows, load reports and control checks."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.cdc import OP_DELETE, OP_INSERT, OP_UPDATE_AFTER, batch_id
from tidemart.operators import changes as change_ops
from tidemart.operators import control, lineage, reconciliation, scd2
from tidemart.operators.facts import FACT_COLUMNS, HEADER_FIELDS, FactReplay
from tidemart.operators.rules import Rule, check_table, score_rules
from tidemart.plans.changes import order_header_upsert
from tidemart.plans.incremental import GOLD_TABLES, LOOKUPS, SILVER_TABLES, StoredWarehouse, refresh_gold
from tidemart.plans.warehouse import Warehouse
from tidemart.schemas import CUSTOMER, FEEDS, ORDER_DETAIL, PRODUCT
from tidemart.session import cut_lineage, scratch_path
from tidemart.sources.staging import StagingArea
from tidemart.sources.store import VersionedStore
from tidemart.sources.tables import read_feed, read_table

LATENCY_AS_OF = "2026-01-08 00:00:00"


def _dimension(dim: DataFrame, spec) -> DataFrame:
    return dim.select(*spec.columns, *scd2.VERSION_COLUMNS)


def merge_product_history(spark: SparkSession, root: str) -> DataFrame:
    """The Type 2 product dimension after every landing day of the feed."""
    return _dimension(Warehouse.open(spark, root).dim_product, PRODUCT)


def merge_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """The Type 2 customer dimension after every landing day of the feed."""
    return _dimension(Warehouse.open(spark, root).dim_customer, CUSTOMER)


def load_sales_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """The silver sales fact after every landing day of both order feeds."""
    return Warehouse.open(spark, root).fact.select(FACT_COLUMNS)


def audit_log(w: Warehouse) -> DataFrame:
    """Audit rows of the three silver loads, one per batch and process."""
    def days(*names):
        return reduce(DataFrame.union, [w.feed(n).select("ingest_date") for n in names]).distinct()

    entries = []
    for spec, events, feeds in ((PRODUCT, w.product_events, ["product_cdc"]),
                                (CUSTOMER, w.customer_events, ["customer_cdc"])):
        counts = days(*feeds).join(scd2.merge_counts(events), "ingest_date", "left")
        entries.append(control.audit_rows(counts.withColumn("batch_id", batch_id("ingest_date")),
                                          spec.process_name, spec.silver_table))
    fact_days = days("order_header_cdc", "order_detail_cdc").join(w.fact_replay.load_counts(), "ingest_date", "left")
    entries.append(control.audit_rows(fact_days.withColumn("batch_id", batch_id("ingest_date")),
                                      ORDER_DETAIL.process_name, ORDER_DETAIL.silver_table))
    return reduce(DataFrame.unionByName, entries)


def merge_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the silver loads with their row counts."""
    return audit_log(Warehouse.open(spark, root))


def batch_run_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch, its job runs against its audit rows."""
    return reconciliation.batch_run_reconciliation(read_table(spark, root, "job_runs"),
                                                   read_table(spark, root, "run_batches"),
                                                   audit_log(Warehouse.open(spark, root)))


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose loaded lines do not add up to the header's total."""
    return reconciliation.order_total_mismatches(order_header_upsert(spark, root), Warehouse.open(spark, root).fact)


def latest_successful_batch(spark: SparkSession, root: str) -> DataFrame:
    """Highest batch id with a successful silver audit row."""
    return control.latest_successful_batch(audit_log(Warehouse.open(spark, root)))


def _silver_tables(w: Warehouse) -> dict[str, DataFrame]:
    return {"silver.dim_product": w.dim_product, "silver.dim_customer": w.dim_customer,
            "silver.fact_sales_order": w.fact}


def table_load_latency(spark: SparkSession, root: str, as_of: str = LATENCY_AS_OF) -> DataFrame:
    """Minutes since each silver table's latest load."""
    return control.load_latency(_silver_tables(Warehouse.open(spark, root)), as_of)


def silver_row_counts(spark: SparkSession, root: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Row counts of silver and gold tables next to the caller's expectations."""
    w = Warehouse.open(spark, root)
    tables = {**_silver_tables(w), "gold.dim_product": w.gold_product, "gold.fact_sales": w.star.fact}
    return control.row_counts(spark, tables, expected)


def rejected_fact_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Every offered line correction the fact load did not apply, with the reason."""
    return Warehouse.open(spark, root).fact_replay.rejected_corrections()


def lines_awaiting_header(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the order lines held back for want of a usable header."""
    w = Warehouse.open(spark, root)
    return w.fact_replay.waiting_lines(w.batch_days())


def _new_store(spark: SparkSession) -> StoredWarehouse:
    return StoredWarehouse(spark, scratch_path(spark, f"warehouse-{uuid.uuid4().hex}"))


def refresh_gold_star(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the gold star from the latest successful silver state and
    report each gold table's row count."""
    w = Warehouse.open(spark, root)
    batch = control.latest_successful_batch(audit_log(w)).first()[0]
    return refresh_gold(spark, _new_store(spark).store, batch, w.dim_product, w.dim_customer, w.fact,
                        {n: w.table(n) for n in LOOKUPS}, w.feed("order_header_cdc"))


def warehouse_batch_run(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One whole warehouse batch: load what landed since the marks stored under
    ``store_root`` (a new store by default) into staging, silver and gold, log
    it and advance the marks. Returns the row count of every table."""
    stored = _new_store(spark) if store_root is None else StoredWarehouse(spark, store_root)
    stored.run_batch(root)
    return stored.row_counts([f"staging.{n}" for n in FEEDS] + SILVER_TABLES + GOLD_TABLES)


def resume_warehouse_batch(spark: SparkSession, root: str, first_run_until: str = "2025-06-30") -> DataFrame:
    """Load a warehouse up to a landing day, then carry on from the stored
    tables with the later days, and report what each table gained."""
    stored = _new_store(spark)
    tables = SILVER_TABLES + GOLD_TABLES
    stored.run_batch(root, first_run_until)
    before = cut_lineage(stored.row_counts(tables).withColumnRenamed("row_count", "rows_before"), "rows_before")
    stored.run_batch(root)
    after = stored.row_counts(tables).withColumnRenamed("row_count", "rows_after")
    loaded = int(first_run_until.replace("-", ""))
    silver = {PRODUCT.silver_table: stored.dimension(PRODUCT), CUSTOMER.silver_table: stored.dimension(CUSTOMER),
              ORDER_DETAIL.silver_table: stored.fact()}
    written = control.row_counts(spark, {t: df.where(F.col("batch_id") > loaded) for t, df in silver.items()})
    return (before.join(after, "table_name")
            .join(written.select("table_name", F.col("actual_rows").alias("_written")), "table_name", "left")
            .select("table_name", "rows_before", "rows_after", F.coalesce("_written", "rows_after").alias("rows_written")))


QUALITY_RULES = [
    Rule("silver.dim_product", "name trimmed", holds="name not like ' %' and name not like '% '"),
    Rule("silver.dim_product", "price covers cost", holds="list_price >= standard_cost"),
    Rule("silver.dim_product", "number unique", unique="product_number"),
    Rule("silver.dim_product", "subcategory known",
         known=("product_subcategory_id", "product_subcategory", "product_subcategory_id")),
    Rule("silver.dim_customer", "territory filled", holds="territory_id is not null"),
    Rule("silver.dim_customer", "type known", holds="customer_type in ('I', 'S')"),
    Rule("silver.dim_customer", "account unique", unique="account_number"),
    Rule("silver.dim_customer", "person known", known=("person_id", "person", "business_entity_id")),
    Rule("silver.fact_sales_order", "quantity positive", holds="order_qty > 0"),
    Rule("silver.fact_sales_order", "product current", known=("product_id", "silver.dim_product", "product_id")),
    Rule("silver.fact_sales_order", "customer current", known=("customer_id", "silver.dim_customer", "customer_id")),
]


def warehouse_quality_report(spark: SparkSession, root: str, rules: list[Rule] = QUALITY_RULES) -> DataFrame:
    """Score the current silver tables against a list of rules. The keys of the failing rows
    are written with the rules that they break, and the scores are read from there."""
    w = Warehouse.open(spark, root)
    tables = {"silver.dim_product": (w.dim_product.where("is_current"), "product_id"),
              "silver.dim_customer": (w.dim_customer.where("is_current"), "customer_id"),
              "silver.fact_sales_order": (w.fact, "sales_order_detail_id")}
    references = {n: rows for n, (rows, _) in tables.items()} | {
        r.known[1]: w.table(r.known[1]) for r in rules if r.known and r.known[1] not in tables}
    checked = {n: cut_lineage(check_table(rows, key, [r for r in rules if r.table == n], references), "checked_rows")
               for n, (rows, key) in tables.items() if any(r.table == n for r in rules)}
    return score_rules(checked, rules)


def reconcile_silver_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Per column, how many current silver rows no longer match the source's latest state.
    Every departure is written to a findings table, and the counts are read from there."""
    w = Warehouse.open(spark, root)

    def latest(spec):
        state = change_ops.latest_state(w.feed(spec.name), spec.key, spec.columns)
        return change_ops.live_rows(state, spec.key, spec.columns)

    orders = order_header_upsert(spark, root).select("sales_order_id", *HEADER_FIELDS)
    sources = {PRODUCT: latest(PRODUCT), CUSTOMER: latest(CUSTOMER),
               ORDER_DETAIL: latest(ORDER_DETAIL).join(orders, "sales_order_id", "left")}
    stored = {PRODUCT: w.dim_product.where("is_current").select(PRODUCT.columns),
              CUSTOMER: w.dim_customer.where("is_current").select(CUSTOMER.columns),
              ORDER_DETAIL: w.fact.select(*ORDER_DETAIL.columns, *HEADER_FIELDS)}
    found = [reconciliation.compare_states(rows, stored[spec], spec.key, spec.silver_table)
             for spec, rows in sources.items()]
    findings = cut_lineage(reduce(DataFrame.unionByName, found), "silver_findings")
    return reconciliation.summarise_findings(findings, {s.silver_table: (rows, s.key) for s, rows in stored.items()})


def trace_silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every silver row with the landed change that its values come from. All four feeds are
    staged with their lineage, and the silver tables are loaded from the staging tables."""
    area = StagingArea(VersionedStore(spark, scratch_path(spark, f"staging-{uuid.uuid4().hex}")))
    area.replace({n: read_feed(spark, root, n) for n in FEEDS}, ops=(OP_DELETE, OP_INSERT, OP_UPDATE_AFTER))
    traced = []
    for spec in (PRODUCT, CUSTOMER):
        staged = area.read(spec.name)
        versions = cut_lineage(scd2.replay_history(staged, spec), "traced_versions")
        traced.append(lineage.version_origins(versions, staged, spec))
    lines = area.read("order_detail_cdc")
    replay = FactReplay(lines, area.read("order_header_cdc"), keep=cut_lineage)
    traced.append(lineage.line_origins(replay.corrected, lines))
    return reduce(DataFrame.unionByName, traced)
