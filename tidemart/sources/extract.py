"""Incremental extraction of change feeds above stored log-position marks,
landed as Parquet by feed and landing day, and a partitioned JDBC reader for
pulling from the source database.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.cdc import OP_DELETE, OP_INSERT, OP_UPDATE_AFTER, lsn_above

EXTRACTED_OPS = (OP_DELETE, OP_INSERT, OP_UPDATE_AFTER)


def shared_upper_bound(feeds: dict[str, DataFrame]) -> bytes | None:
    """The greatest log position over all feeds, fixed before any copy.

    One value is read back to the driver: it parameterises every feed's
    range, like the bound a scheduler passes to its copy steps.
    """
    maxima = reduce(DataFrame.unionByName,
                    [df.select(F.max("cdc_lsn").alias("m")) for df in feeds.values()])
    return maxima.agg(F.max("m")).first()[0]


def changes_in_range(feed: DataFrame, mark: bytes | None, upper: bytes | None) -> DataFrame:
    """Rows with op 1, 2 or 4 and ``mark < cdc_lsn <= upper`` (no lower limit
    for a NULL mark). Repeats stay and nothing is netted per key."""
    lsn = F.col("cdc_lsn")
    low = F.lit(mark).cast("binary") if mark is not None else F.lit(None).cast("binary")
    return feed.where(F.col("cdc_op").isin(*EXTRACTED_OPS) & lsn_above(lsn, low)
                      & (lsn <= F.lit(upper).cast("binary")))


EXTRACT_SCHEMA = T.StructType([
    T.StructField("number", T.LongType(), False),
    T.StructField("run", T.IntegerType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("capture_instance", T.StringType(), False),
    T.StructField("from_lsn", T.BinaryType()),
    T.StructField("to_lsn", T.BinaryType()),
    T.StructField("extract", T.StringType()),
    T.StructField("finished_ts", T.TimestampNTZType(), False),
])


class LandingArea:
    """Landed changes of source tables, and how far each table has been taken.

    Layout under ``root``::

        rows/table_name=<table>/extract=<id>/ingest_date=<day>/...
        extracts/      one row per finished extract of a table, with the ends of its range

    Readers see the rows of finished extracts only, and the end of a table's last
    finished range is its mark. Both therefore change with one written row: a run
    that fails before it leaves rows that nobody sees, and the next run takes the
    range again, together with what has come since.

    Where a range begins below an earlier one's end, because a mark was set back, it
    replaces the earlier rows above its beginning. An area has one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def extracts(self) -> DataFrame:
        """Finished extracts, numbered in order."""
        try:
            return self.spark.read.schema(EXTRACT_SCHEMA).parquet(f"{self.root}/extracts")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], EXTRACT_SCHEMA)

    def marks(self) -> DataFrame:
        """The mark of each table that has one."""
        last = F.max_by(F.struct("to_lsn", "finished_ts"), "number").alias("m")
        return self.extracts().groupBy("table_name", "capture_instance").agg(last).select(
            "table_name", "capture_instance", F.col("m.to_lsn").alias("last_lsn"),
            F.col("m.finished_ts").alias("last_processed_ts"))

    def mark(self, table_name: str) -> bytes | None:
        """Where the next extract of a table begins; None takes it from the start."""
        row = self.marks().where(F.col("table_name") == table_name).first()
        return None if row is None or row["last_lsn"] is None else bytes(row["last_lsn"])

    def next_run(self) -> int:
        return (self.extracts().agg(F.max("run")).first()[0] or 0) + 1

    def land(self, rows: DataFrame, table_name: str) -> str:
        """Write one extract's rows by landing day; returns the extract's id."""
        extract = uuid.uuid4().hex
        (rows.repartition("ingest_date").write.partitionBy("ingest_date")
         .parquet(f"{self.root}/rows/table_name={table_name}/extract={extract}"))
        return extract

    def finish(self, table_name: str, start: bytes | None, end: bytes | None, extract: str | None = None,
               run: int = 0) -> None:
        """Show an extract's rows and move its table's mark to ``end``. Without an
        extract, this only sets the mark."""
        number = (self.extracts().agg(F.max("number")).first()[0] or 0) + 1
        row = (number, run, table_name, table_name, start, end, extract, dt.datetime.now().replace(microsecond=0))
        self.spark.createDataFrame([row], EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/extracts")

    def extract(self, feeds: dict[str, DataFrame]) -> bytes | None:
        """Take each feed's changes above its mark, up to one bound that is fixed
        before any feed is read. Every feed's mark moves, also without rows."""
        upper, run = shared_upper_bound(feeds), self.next_run()
        for name, feed in feeds.items():
            start = self.mark(name)
            self.finish(name, start, upper, self.land(changes_in_range(feed, start, upper), name), run)
        return upper

    def read(self, table_name: str, schema: T.StructType, first_day=None, last_day=None) -> DataFrame:
        """A table's landed rows, of all landing days or of those from ``first_day`` to
        ``last_day``, with ``table_name``, ``run`` and ``source_file``. Days without files hold no rows."""
        later = Window.partitionBy("table_name").orderBy("number").rowsBetween(1, Window.unboundedFollowing)
        seen = (self.extracts().where(F.col("table_name") == table_name)
                .withColumns({"_limit": F.min("from_lsn").over(later),
                              "_replaced": F.coalesce(F.bool_or(F.col("from_lsn").isNull()).over(later), F.lit(False))})
                .where("extract is not null and not _replaced").select("extract", "run", "_limit"))
        fields = {f.name: f for f in schema.fields if f.name != "ingest_date"}
        partitions = [T.StructField("table_name", T.StringType()), T.StructField("extract", T.StringType()),
                      T.StructField("ingest_date", T.DateType())]
        whole = T.StructType([*fields.values(), *partitions])
        if seen.isEmpty():
            rows = self.spark.createDataFrame([], whole).withColumn("source_file", F.lit(None).cast("string"))
        else:
            rows = (self.spark.read.schema(whole).option("basePath", f"{self.root}/rows")
                    .parquet(f"{self.root}/rows/table_name={table_name}").withColumn("source_file", F.col("_metadata.file_path")))
        if first_day is not None:
            rows = rows.where(F.col("ingest_date") >= F.lit(first_day).cast("date"))
        if last_day is not None:
            rows = rows.where(F.col("ingest_date") <= F.lit(last_day).cast("date"))
        return (rows.join(seen, "extract").where(F.col("_limit").isNull() | (F.col("cdc_lsn") <= F.col("_limit")))
                .select(*fields, "ingest_date", "table_name", "run", "source_file"))


def jdbc_source(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
                lower: int | None = None, upper: int | None = None, partitions: int = 8,
                properties: dict | None = None) -> DataFrame:
    """Read a source table (or a parenthesised query with an alias) over
    JDBC, split into ``partitions`` parallel ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()
