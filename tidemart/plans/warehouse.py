"""The warehouse built from a folder of raw tables: silver replays, the gold
star and the measures, wired once and reused lazily.

``Warehouse(spark, root)`` reads the change feeds and lookups under
``root``. Each silver table is the result of applying every landing day in
order; it is materialised once in the shared checkpoint folder, which cuts
the lineage (a lost executor does not replay the feeds) and lets the star,
the measures and the reports read the same state.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import scd2, star
from tidemart.operators.facts import FactReplay
from tidemart.schemas import CUSTOMER, PRODUCT
from tidemart.session import cut_lineage
from tidemart.sources.tables import read_feed, read_feed_until, read_table


_OPENED: dict[tuple, "Warehouse"] = {}


class Warehouse:
    """Silver and gold tables derived from the raw tables under ``root``.

    ``until`` limits the feeds to the landing days up to and including that
    date, giving the warehouse as it stood after that day's batch.
    ``refresh_ts`` stamps the gold tables' ``load_ts`` (default: now).
    """

    def __init__(self, spark: SparkSession, root: str, until=None, refresh_ts=None):
        self.spark = spark
        self.root = root
        self.until = until
        self.refresh_ts = refresh_ts

    @classmethod
    def open(cls, spark: SparkSession, root: str, until=None) -> "Warehouse":
        """The session's warehouse over ``root``: silver and gold are built
        on first use and then served to every later query of the session,
        as reports read a built star instead of replaying the feeds."""
        key = (spark.sparkContext.applicationId, root, str(until))
        if key not in _OPENED:
            _OPENED[key] = cls(spark, root, until)
        return _OPENED[key]

    def feed(self, name: str) -> DataFrame:
        if self.until is None:
            return read_feed(self.spark, self.root, name)
        return read_feed_until(self.spark, self.root, name, self.until)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # silver ---------------------------------------------------------------

    @cached_property
    def product_events(self) -> DataFrame:
        return cut_lineage(scd2.replay_events(self.feed("product_cdc"), PRODUCT), "product_events")

    @cached_property
    def customer_events(self) -> DataFrame:
        return cut_lineage(scd2.replay_events(self.feed("customer_cdc"), CUSTOMER), "customer_events")

    @cached_property
    def dim_product(self) -> DataFrame:
        return scd2.versions_from_events(self.product_events, PRODUCT)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return scd2.versions_from_events(self.customer_events, CUSTOMER)

    @cached_property
    def fact_replay(self) -> FactReplay:
        # The folded lines feed the fact and its reports; they are written once.
        return FactReplay(self.feed("order_detail_cdc"), self.feed("order_header_cdc"), keep=cut_lineage)

    @cached_property
    def fact(self) -> DataFrame:
        """The silver fact, whose columns are read from the folded lines."""
        return self.fact_replay.fact()

    # gold -----------------------------------------------------------------

    @cached_property
    def gold_product(self) -> DataFrame:
        return cut_lineage(star.gold_dim_product(self.dim_product, self.table("product_subcategory"),
                                                 self.table("product_category"), refresh_ts=self.refresh_ts),
                           "gold_dim_product")

    @cached_property
    def gold_customer(self) -> DataFrame:
        return cut_lineage(star.gold_dim_customer(
            self.dim_customer, self.table("person"), self.table("customer_address"), self.table("address"),
            self.table("state_province"), self.table("sales_territory"), refresh_ts=self.refresh_ts),
            "gold_dim_customer")

    @cached_property
    def gold_territory(self) -> DataFrame:
        return cut_lineage(star.gold_dim_territory(self.table("sales_territory"), refresh_ts=self.refresh_ts),
                           "gold_dim_territory")

    @cached_property
    def gold_date(self) -> DataFrame:
        return cut_lineage(star.gold_dim_date(self.feed("order_header_cdc")), "gold_dim_date")

    def gold_fact(self) -> DataFrame:
        """The star's fact with ``fact_key``, numbered from the written rows."""
        return star.number_facts(self.star.fact)

    @cached_property
    def star(self) -> star.Star:
        """The star as the measures read it (the fact without ``fact_key``)."""
        fact = star.gold_fact_sales(self.fact, self.gold_product, self.gold_customer, self.gold_date,
                                    self.gold_territory)
        return star.Star(fact=cut_lineage(fact, "gold_fact_sales"), product=self.gold_product,
                         customer=self.gold_customer, territory=self.gold_territory, date=self.gold_date)

    def dropped_lines(self) -> DataFrame:
        return star.dropped_sales_lines(self.fact, self.gold_product, self.gold_customer, self.gold_date)

    def batch_days(self) -> DataFrame:
        """Landing days of the fact load: days with header or line rows."""
        return (self.feed("order_detail_cdc").select(F.col("ingest_date").alias("b"))
                .union(self.feed("order_header_cdc").select(F.col("ingest_date").alias("b")))
                .distinct())
