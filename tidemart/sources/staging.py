"""Staging tables: the changes a load reads, by landing day, each row with its
operation's name, processing time and source file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators.changes import add_lineage, stage_changes
from tidemart.schemas import FEEDS
from tidemart.sources.store import VersionedStore


class StagingArea:
    """One staging table per change feed, partitioned by landing day."""

    def __init__(self, store: VersionedStore):
        self.store = store

    def replace(self, feeds: dict[str, DataFrame], ops: tuple[int, ...] | None = None) -> None:
        """Put the rows of ``feeds`` in place of what their tables held. ``ops`` names
        the operations to stage, by default those that each feed's own rule keeps.

        All tables switch together, so a failed run leaves the earlier rows readable.
        """
        entries = []
        for name, feed in feeds.items():
            staged = add_lineage(stage_changes(feed, FEEDS[name], ops))
            entries.append((f"staged.{name}", "", self.store.write(f"staged.{name}", staged, 0, "ingest_date")))
        self.store.commit(0, entries)

    def read(self, name: str, day=None) -> DataFrame:
        """Staged rows of one landing day, or of all. A day or table that holds
        nothing gives no rows; only the day's folder is read."""
        spec = FEEDS[name]
        texts = ["operation_type", *(["row_hash"] if spec.hashed else []), "source_file"]
        schema = T.StructType([*spec.schema.fields, *[T.StructField(c, T.StringType()) for c in texts],
                               T.StructField("processing_ts", T.TimestampNTZType()),
                               T.StructField("ingest_date", T.DateType())])
        path = self.store.current_paths(f"staged.{name}").get("")
        spark = self.store.spark
        rows = spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)
        return rows if day is None else rows.where(F.col("ingest_date") == F.lit(day).cast("date"))
