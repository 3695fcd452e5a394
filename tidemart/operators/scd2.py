"""Type 2 slowly changing dimensions from a change feed.

Each landing day of the feed is one batch. Per batch and key the rule is:

* drop before-update images (op 3) and changes whose log position is not
  above the key's greatest stored ``load_lsn``;
* the last remaining change by (``cdc_lsn``, ``cdc_seq``, ``cdc_op``) is the
  batch's image of the key;
* a delete closes the current version;
* with no current version, the image opens one if the batch holds an insert;
* otherwise, unless the batch holds only inserts, a new version replaces the
  current one when a tracked column differs (NULLs read as a per-column
  default, text compared exactly).

That rule is written once, as Column expressions in :func:`decide`.
:func:`replay_events` applies any number of batches in landing order in a
single pass, from nothing or from a stored dimension, which
:func:`extend_versions` then brings up to date. Changes are first reduced to one
constant-size summary per (key, landing day) with a partial aggregate, so a
hot key costs no more than its number of landing days; the per-key fold then
runs inside the JVM through Spark's ``aggregate`` higher-order function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.cdc import (
    OP_DELETE,
    OP_INSERT,
    OP_UPDATE_BEFORE,
    batch_id,
    batch_time,
    change_order,
    lsn_above,
    open_end,
)
from tidemart.schemas import TableSpec

# Actions a batch can take on one key.
NONE, OPEN_NEW, OPEN_SUCCESSOR, CLOSE_DELETED = 0, 1, 2, 3

VERSION_COLUMNS = ["valid_from", "valid_to", "is_current", "load_lsn", "load_ts", "batch_id"]


def tracked_values(get, spec: TableSpec) -> Column:
    """Struct of the tracked columns with NULLs read as their defaults.

    ``get(name)`` returns the Column of a business column, so the same
    expression serves rows, struct fields and lambda variables.
    """
    fields = []
    for name, default in spec.tracked:
        if isinstance(default, str):
            value = F.coalesce(get(name), F.lit(default))
        elif default == 0:
            value = F.coalesce(get(name).cast("decimal(19,4)"), F.lit(0).cast("decimal(19,4)"))
        else:
            value = F.coalesce(get(name).cast("bigint"), F.lit(default).cast("bigint"))
        fields.append(value.alias(name))
    return F.struct(*fields)


def batch_summaries(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (key, landing day): the day's last change and the log
    positions of its last insert and its last delete or update.

    Exact repeats need no removal: they change neither the maximum nor the
    presence of an insert.
    """
    order = change_order()
    image = F.struct(*[F.col(c) for c in spec.columns], "cdc_lsn", "cdc_op")
    return (changes
            .where(F.col("cdc_op").isNotNull() & (F.col("cdc_op") != OP_UPDATE_BEFORE)
                   & F.col(spec.key).isNotNull())
            .groupBy(spec.key, "ingest_date")
            .agg(F.max_by(image, order).alias("img"),
                 F.max(F.when(F.col("cdc_op") == OP_INSERT, F.col("cdc_lsn"))).alias("ins_lsn"),
                 F.max(F.when(F.col("cdc_op") != OP_INSERT, F.col("cdc_lsn"))).alias("upd_lsn")))


def decide(live: Column, thr: Column, current: Column, img: Column, ins_lsn: Column,
           upd_lsn: Column, spec: TableSpec) -> Column:
    """The action of one batch on one key.

    ``live`` says whether the key has a current version, ``thr`` is its
    greatest stored ``load_lsn`` (NULL for a new key) and ``current`` the
    tracked values of its current version.
    """
    fresh = lsn_above(img["cdc_lsn"], thr)
    holds_insert = ins_lsn.isNotNull() & lsn_above(ins_lsn, thr)
    holds_other = upd_lsn.isNotNull() & lsn_above(upd_lsn, thr)
    differs = ~tracked_values(lambda c: img[c], spec).eqNullSafe(current)
    return (F.when(~fresh, F.lit(NONE))
            .when(img["cdc_op"] == OP_DELETE,
                  F.when(live, F.lit(CLOSE_DELETED)).otherwise(F.lit(NONE)))
            .when(~live, F.when(holds_insert, F.lit(OPEN_NEW)).otherwise(F.lit(NONE)))
            .when(holds_other & differs, F.lit(OPEN_SUCCESSOR))
            .otherwise(F.lit(NONE)))


def _fold_types(summaries: DataFrame, spec: TableSpec) -> tuple[T.DataType, T.DataType]:
    img_type = summaries.schema["img"].dataType
    tk_type = summaries.select(tracked_values(lambda c: F.col("img")[c], spec)).schema[0].dataType
    event_type = T.StructType([
        T.StructField("b", T.DateType()),
        T.StructField("action", T.IntegerType()),
        T.StructField("img", img_type),
    ])
    return tk_type, event_type


def _stored_state(dim: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key of a stored dimension, what :func:`decide` needs to know."""
    return (dim.groupBy(spec.key)
            .agg(F.max("load_lsn").alias("thr"), F.bool_or("is_current").alias("live"),
                 F.max_by(tracked_values(F.col, spec), F.col("is_current").cast("int")).alias("tk")))


def replay_events(changes: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """Every action taken when all landing days are applied in order, starting
    from the ``stored`` dimension, or from an empty one.

    Columns: key, ``b`` (landing day), ``action``, ``img`` (the image) and
    ``next_b`` (the key's next action day, NULL for its last).
    """
    summaries = batch_summaries(changes, spec)
    tk_type, event_type = _fold_types(summaries, spec)

    def step(acc: Column, x: Column) -> Column:
        img = x["img"]
        action = decide(acc["live"], acc["thr"], acc["tk"], img, x["ins_lsn"], x["upd_lsn"], spec)
        opens = action.isin(OPEN_NEW, OPEN_SUCCESSOR)
        event = F.struct(x["b"].alias("b"), action.alias("action"), img.alias("img"))
        return F.struct(
            F.when(opens, img["cdc_lsn"]).otherwise(acc["thr"]).alias("thr"),
            F.when(opens, F.lit(True)).when(action == CLOSE_DELETED, F.lit(False))
            .otherwise(acc["live"]).alias("live"),
            F.when(opens, tracked_values(lambda c: img[c], spec)).otherwise(acc["tk"]).alias("tk"),
            F.when(action != NONE, F.concat(acc["ev"], F.array(event)))
            .otherwise(acc["ev"]).alias("ev"),
        )

    known = stored is not None
    start = F.struct(
        (F.col("thr") if known else F.lit(None).cast("binary")).alias("thr"),
        (F.coalesce("live", F.lit(False)) if known else F.lit(False)).alias("live"),
        (F.col("tk") if known else F.lit(None).cast(tk_type)).alias("tk"),
        F.array().cast(T.ArrayType(event_type)).alias("ev"),
    )
    days = F.array_sort(F.collect_list(F.struct(
        F.col("ingest_date").alias("b"), "img", "ins_lsn", "upd_lsn")))
    per_key = summaries.groupBy(spec.key).agg(days.alias("days"))
    if known:
        per_key = per_key.join(_stored_state(stored, spec), spec.key, "left")
    folded = per_key.select(spec.key, F.aggregate("days", start, step)["ev"].alias("ev"))
    with_next = F.transform(
        "ev", lambda e, i: F.struct(e["b"].alias("b"), e["action"].alias("action"),
                                    e["img"].alias("img"),
                                    F.get(F.col("ev"), i + 1)["b"].alias("next_b")))
    return (folded.select(spec.key, F.explode(with_next).alias("e"))
            .select(spec.key, "e.b", "e.action", "e.img", "e.next_b"))


def versions_from_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Versions opened by the events, closed by the key's next event."""
    closed = F.col("next_b").isNotNull()
    return (events.where(F.col("action").isin(OPEN_NEW, OPEN_SUCCESSOR))
            .select(*[F.col("img")[c].alias(c) for c in spec.columns],
                    batch_time("b").alias("valid_from"),
                    F.when(closed, batch_time("next_b")).otherwise(open_end()).alias("valid_to"),
                    (~closed).alias("is_current"),
                    F.col("img")["cdc_lsn"].alias("load_lsn"),
                    batch_time("b").alias("load_ts"),
                    batch_id(F.coalesce("next_b", "b")).alias("batch_id")))


def replay_history(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The dimension after applying every landing day of ``changes`` in order
    to an empty dimension."""
    return versions_from_events(replay_events(changes, spec), spec)


def merge_counts(events: DataFrame) -> DataFrame:
    """Per landing day: versions opened, closed by a delete, and closed in all."""
    a = F.col("action")
    return (events.groupBy(F.col("b").alias("ingest_date"))
            .agg(F.count_if(a.isin(OPEN_NEW, OPEN_SUCCESSOR)).alias("rows_inserted"),
                 F.count_if(a == CLOSE_DELETED).alias("rows_deleted"),
                 F.count_if(a.isin(OPEN_SUCCESSOR, CLOSE_DELETED)).alias("rows_closed")))


def extend_versions(dim: DataFrame, events: DataFrame, spec: TableSpec) -> DataFrame:
    """A stored dimension after the events that :func:`replay_events` found
    when starting from it. A key's first event closes its current version.

    Applying the same changes again finds no events, because each is at or
    below the stored ``load_lsn`` or equal to the current version.
    """
    closing = events.groupBy(spec.key).agg(F.min("b").alias("_close"))
    close = F.col("is_current") & F.col("_close").isNotNull()
    kept = dim.join(closing, spec.key, "left").select(
        *spec.columns, "valid_from",
        F.when(close, batch_time("_close")).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & ~close).alias("is_current"), "load_lsn", "load_ts",
        F.when(close, batch_id("_close")).otherwise(F.col("batch_id")).alias("batch_id"))
    return kept.unionByName(versions_from_events(events, spec))


def empty_dimension(spark, spec: TableSpec) -> DataFrame:
    """A dimension with no rows, in the stored layout."""
    fields = [f for f in spec.schema.fields if f.name in spec.columns] + [
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("load_lsn", T.BinaryType()),
        T.StructField("load_ts", T.TimestampNTZType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
    return spark.createDataFrame([], T.StructType(fields))


def current_versions(dim: DataFrame) -> DataFrame:
    """The current version of each live key."""
    return dim.where(F.col("is_current"))


def versions_as_of(dim: DataFrame, at) -> DataFrame:
    """The version of each key valid at ``at``: valid_from <= at < valid_to."""
    at_col = F.lit(at).cast("timestamp_ntz")
    return dim.where((F.col("valid_from") <= at_col) & (at_col < F.col("valid_to")))
