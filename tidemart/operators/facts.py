"""The silver sales fact: order lines joined to their order headers, loaded
once per line and corrected for seven days.

Each landing day is a batch ``b`` with process time ``T`` (the day at 02:00).
Per batch:

1. a line with an insert landed so far, a non-NULL ``product_id`` in its
   last insert image and not yet loaded is loaded when its order has a
   header, i.e. the order's last header change landed so far is not a
   delete; it takes that header's customer, territory and dates;
2. the update images (op 4) of loaded lines that landed so far and were not
   judged yet are judged: the greatest (``cdc_lsn``, ``cdc_seq``) above the
   line's ``load_lsn`` overwrites quantity, price, discount and total when
   the order date is at most seven days before ``T`` and quantity, price or
   discount differs.

:func:`replay_fact` computes the outcome of all batches in one pass:

* an order's header history becomes one row, which its inserted lines meet in a
  skew-tolerant shuffle join on the order id;
* lines and corrections are then dealt by line id once, and everything else (the
  first day on which insert and header are usable, the corrections of each judging
  day and their fold, with Spark's ``aggregate`` higher-order function) happens
  where they lie. Rows are dealt before they are summarised, so that no task
  sorts a whole input file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.blocks import named_blocks, within_blocks
from tidemart.functions.cdc import OP_DELETE, OP_INSERT, OP_UPDATE_AFTER, batch_id, batch_time
from tidemart.functions.spans import merged_ends, running, span_ends

CORRECTION_WINDOW_DAYS = 7

HEADER_FIELDS = ["customer_id", "territory_id", "order_date", "due_date", "ship_date"]

FACT_COLUMNS = ["sales_order_detail_id", "sales_order_id", "customer_id", "product_id", "order_date",
                "ship_date", "due_date", "order_qty", "unit_price", "unit_price_discount", "line_total",
                "territory_id", "load_lsn", "load_ts", "batch_id", "cdc_op"]

MEASURES = ["order_qty", "unit_price", "unit_price_discount", "line_total"]


def header_history(headers: DataFrame) -> DataFrame:
    """Per order, ``headers``: for each landing day ``b`` of header rows, the
    order's header as of that day, i.e. its last change by (lsn, seq, op)."""
    order = F.struct("cdc_lsn", "cdc_seq", "cdc_op")
    image = F.struct(*[F.col(c) for c in HEADER_FIELDS], "cdc_op")
    daily = (headers
             .where(F.col("cdc_op").isin(OP_DELETE, OP_INSERT, OP_UPDATE_AFTER)
                    & F.col("sales_order_id").isNotNull())
             .select("sales_order_id", "ingest_date", *HEADER_FIELDS, "cdc_lsn", "cdc_seq", "cdc_op")
             .repartition("sales_order_id")
             .groupBy("sales_order_id", "ingest_date")
             .agg(F.max_by(image, order).alias("img"), F.max(order).alias("ord")))
    so_far = Window.partitionBy("sales_order_id").orderBy("ingest_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    days = daily.select("sales_order_id", F.struct(F.col("ingest_date").alias("b"),
                                                   F.max_by("img", "ord").over(so_far).alias("hdr")).alias("day"))
    return days.groupBy("sales_order_id").agg(F.array_sort(F.collect_list("day")).alias("headers"))


def _since(headers: Column, day: Column) -> Column:
    """The header in force on ``day`` and all later ones."""
    return F.filter(headers, lambda h, i: F.coalesce(F.get(headers, i + 1)["b"] > day, F.lit(True)))


def _first_usable(headers: Column) -> Column:
    """The first header that is not a delete."""
    return F.get(F.filter(headers, lambda h: h["hdr"]["cdc_op"] != OP_DELETE), 0)


def _until_usable(headers: Column) -> Column:
    """The headers up to the first that is not a delete."""
    return F.filter(headers, lambda h: F.coalesce(h["b"] <= _first_usable(headers)["b"], F.lit(True)))


def insert_history(details: DataFrame, headers: DataFrame, known: DataFrame | None,
                   keep: Callable[[Column], Column]) -> DataFrame:
    """Per line and insert landing day ``b``, the line's last insert image so far,
    with what to ``keep`` of its order's headers in force since that image landed
    (``held``), and the line's next insert landing day. Lines that are already
    ``known`` are left out."""
    order = F.struct("cdc_lsn", "cdc_seq")
    image = F.struct("sales_order_id", "product_id", *MEASURES, "cdc_lsn", "cdc_seq", "ingest_date")
    inserts = (details
               .where((F.col("cdc_op") == OP_INSERT) & F.col("sales_order_detail_id").isNotNull())
               .select("sales_order_detail_id", "ingest_date", "sales_order_id", "product_id", *MEASURES,
                       "cdc_lsn", "cdc_seq")
               .join(header_history(headers), "sales_order_id", "left")
               .withColumn("headers", _since(F.col("headers"), F.col("ingest_date")))
               .withColumn("held", keep(F.col("headers"))).drop("headers"))
    daily = (inserts.repartition("sales_order_detail_id")
             .groupBy("sales_order_detail_id", "ingest_date")
             .agg(F.max_by(F.struct(image.alias("ins"), "held"), order).alias("img"), F.max(order).alias("ord")))
    if known is not None:  # here the inserts already lie dealt by line
        daily = daily.join(known, "sales_order_detail_id", "left_anti")
    days = Window.partitionBy("sales_order_detail_id").orderBy("ingest_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.select("sales_order_detail_id", F.col("ingest_date").alias("b"),
                         F.max_by("img", "ord").over(so_far).alias("img"),
                         F.min("ingest_date").over(so_far).alias("first_insert_day"),
                         F.lead("ingest_date").over(days).alias("next_insert_day"))
            .select("sales_order_detail_id", "b", "img.*", "first_insert_day", "next_insert_day"))


def line_timeline(details: DataFrame, headers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every day on which a line's insert image or its order's header changes,
    with both as of that day. Header changes after an insert's first usable
    header are left out: the line is loaded by then, or waits for another insert.
    So are lines that are already ``known``.

    Columns: line id, ``b``, ``ins``, ``hdr``, ``ready`` (insert with a
    product), ``usable`` (header present and not deleted), ``next_b`` (the
    line's next change day) and ``first_insert_day``.
    """
    inserts = insert_history(details, headers, known, _until_usable)
    held, b, following = F.col("held"), F.col("b"), F.col("next_insert_day")
    held_type = inserts.schema["held"].dataType
    none_yet = F.struct(b.alias("b"), F.lit(None).cast(held_type.elementType["hdr"].dataType).alias("hdr"))
    met = F.transform(F.filter(_since(held, b), lambda h: F.coalesce(h["b"] < following, F.lit(True))),
                      lambda h: F.struct(F.greatest(h["b"], b).alias("b"), h["hdr"].alias("hdr")))
    # A line can land before its order's first header.
    met = F.when(F.get(held, 0)["b"] <= b, met).otherwise(
        F.concat(F.array(none_yet), F.coalesce(met, F.array().cast(held_type))))
    days = Window.partitionBy("sales_order_detail_id").orderBy("b")
    return (inserts.select("sales_order_detail_id", "ins", "first_insert_day", F.explode(met).alias("day"))
            .select("sales_order_detail_id", "day.b", "ins", "day.hdr", "first_insert_day",
                    F.col("ins")["product_id"].isNotNull().alias("ready"),
                    F.coalesce(F.col("day.hdr")["cdc_op"] != OP_DELETE, F.lit(False)).alias("usable"))
            .withColumn("next_b", F.lead("b").over(days)))


def loaded_lines(details: DataFrame, headers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each line's load: the first day on which its last insert image has a product
    and its order a header that is not a delete. Lines that still wait have no
    ``load_b``, and their last insert as ``waits``. Lines already ``known`` are left out.

    Only the first usable header can load a line, so no other one travels with it.
    """
    inserts = insert_history(details, headers, known, _first_usable)
    header, ins, b = F.col("held"), F.col("ins"), F.col("b")
    day = F.greatest(header["b"], b)
    in_time = F.coalesce(header["b"] < F.col("next_insert_day"), F.lit(True))
    load_day = F.when(ins["product_id"].isNotNull() & header.isNotNull() & in_time, day)
    load, last = F.col("l"), F.col("last")
    return (inserts.groupBy("sales_order_detail_id")
            .agg(F.min_by(F.struct(day.alias("b"), "ins", header["hdr"].alias("hdr")), load_day).alias("l"),
                 F.max_by("ins", "b").alias("last"))
            .select("sales_order_detail_id", load["b"].alias("load_b"),
                    load["ins"].dropFields("cdc_seq", "ingest_date").alias("ins"), load["hdr"].alias("hdr"),
                    F.when(load.isNull(), last).alias("waits")))


def _recent(order_date: Column, day: Column) -> Column:
    """The order is at most seven days old at the batch's process time."""
    return (order_date.cast("timestamp_ntz")
            >= batch_time(day) - F.expr(f"INTERVAL {CORRECTION_WINDOW_DAYS} DAYS"))


def distinct_updates(details: DataFrame) -> DataFrame:
    """Distinct update images (op 4): one per (line, lsn, seq)."""
    return (details
            .where((F.col("cdc_op") == OP_UPDATE_AFTER) & F.col("sales_order_detail_id").isNotNull())
            .select("sales_order_detail_id", "cdc_lsn", "cdc_seq", "ingest_date", *MEASURES)
            .repartition("sales_order_detail_id")
            .groupBy("sales_order_detail_id", "cdc_lsn", "cdc_seq")
            .agg(F.min("ingest_date").alias("ingest_date"),
                 *[F.first(c).alias(c) for c in MEASURES]))


def judged_updates(updates: DataFrame, loaded: DataFrame) -> DataFrame:
    """Update images of loaded lines with the day they are judged: their
    landing day, or the line's load day if they landed earlier."""
    return (updates.join(loaded.select("sales_order_detail_id", "load_b"), "sales_order_detail_id")
            .withColumn("jb", F.greatest("ingest_date", "load_b")))


def correction_log(loaded: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold each loaded line's judging days in order.

    Returns per line the final ``state`` and ``log``, one entry per judging
    day: the state before it, the day's greatest image and whether it was
    applied. A line without an applied correction has no ``state``, since it
    is as it was loaded: :func:`with_states` fills it in.
    """
    best = F.struct("cdc_lsn", "cdc_seq", *MEASURES)
    per_day = (updates.groupBy("sales_order_detail_id", F.col("ingest_date").alias("jb"))
               .agg(F.max_by(best, F.struct("cdc_lsn", "cdc_seq")).alias("best"))
               .groupBy("sales_order_detail_id")
               .agg(F.array_sort(F.collect_list(F.struct("jb", "best"))).alias("landed")))
    # Images that landed up to the load day are all judged on that day.
    early = F.array_max(F.transform(F.filter("landed", lambda d: d["jb"] <= F.col("load_b")), lambda d: d["best"]))
    on_load = F.filter(F.array(F.struct(F.col("load_b").alias("jb"), early.alias("best"))), lambda d: d["best"].isNotNull())
    lines = loaded.join(per_day, "sales_order_detail_id", "left").withColumn(
        "days", F.concat(on_load, F.filter("landed", lambda d: d["jb"] > F.col("load_b"))))
    state_type = T.StructType([
        T.StructField("load_lsn", T.BinaryType()),
        T.StructField("load_b", T.DateType()),
        T.StructField("order_qty", T.ShortType()),
        T.StructField("unit_price", T.DecimalType(19, 4)),
        T.StructField("unit_price_discount", T.DecimalType(19, 4)),
        T.StructField("line_total", T.DecimalType(19, 4)),
    ])
    best_type = lines.schema["days"].dataType.elementType["best"].dataType
    log_type = T.StructType([
        T.StructField("jb", T.DateType()),
        T.StructField("before", state_type),
        T.StructField("best", best_type),
        T.StructField("applied", T.BooleanType()),
    ])
    start = F.struct(
        F.struct(F.col("ins")["cdc_lsn"].alias("load_lsn"), F.col("load_b").alias("load_b"),
                 *[F.col("ins")[m].alias(m) for m in MEASURES]).alias("state"),
        F.array().cast(T.ArrayType(log_type)).alias("log"))
    order_date = F.col("hdr")["order_date"]

    def step(acc: Column, x: Column) -> Column:
        s, b = acc["state"], x["best"]
        differs = ((b["order_qty"] != s["order_qty"]) | (b["unit_price"] != s["unit_price"])
                   | (b["unit_price_discount"] != s["unit_price_discount"]))
        applied = (b["cdc_lsn"] > s["load_lsn"]) & _recent(order_date, x["jb"]) & differs
        new_state = F.when(applied, F.struct(b["cdc_lsn"].alias("load_lsn"), x["jb"].alias("load_b"),
                                             *[b[m].alias(m) for m in MEASURES])).otherwise(s)
        entry = F.struct(x["jb"].alias("jb"), s.alias("before"), b.alias("best"), applied.alias("applied"))
        return F.struct(new_state.alias("state"), F.concat(acc["log"], F.array(entry)).alias("log"))

    empty_days = F.array().cast(lines.schema["days"].dataType)
    folded = F.aggregate(F.coalesce(F.col("days"), empty_days), start, step)
    corrected = F.exists(F.col("folded")["log"], lambda entry: entry["applied"])
    return (lines.withColumn("folded", folded)
            .select(*loaded.columns, F.when(corrected, F.col("folded")["state"]).alias("state"),
                    F.col("folded")["log"].alias("log")))


def with_states(folded: DataFrame) -> DataFrame:
    """The loaded lines of :func:`correction_log`, each with its final ``state``."""
    state, ins = F.col("state"), F.col("ins")
    loaded = {"load_lsn": ins["cdc_lsn"], "load_b": F.col("load_b"), **{m: ins[m] for m in MEASURES}}
    fields = [F.when(state.isNull(), value).otherwise(state[name]).alias(name) for name, value in loaded.items()]
    return folded.where(F.col("load_b").isNotNull()).select(
        "sales_order_detail_id", "load_b", "ins", "hdr", F.struct(*fields).alias("state"), "log")


def fact_rows(corrected: DataFrame) -> DataFrame:
    """The silver fact rows from the corrected lines."""
    s, h, i = F.col("state"), F.col("hdr"), F.col("ins")
    return corrected.select(
        "sales_order_detail_id",
        i["sales_order_id"].alias("sales_order_id"),
        h["customer_id"].alias("customer_id"),
        i["product_id"].alias("product_id"),
        h["order_date"].alias("order_date"),
        h["ship_date"].alias("ship_date"),
        h["due_date"].alias("due_date"),
        s["order_qty"].alias("order_qty"),
        s["unit_price"].alias("unit_price"),
        s["unit_price_discount"].alias("unit_price_discount"),
        s["line_total"].alias("line_total"),
        h["territory_id"].alias("territory_id"),
        s["load_lsn"].alias("load_lsn"),
        batch_time(s["load_b"]).alias("load_ts"),
        batch_id(s["load_b"]).alias("batch_id"),
        F.lit(OP_INSERT).alias("cdc_op"),
    )


def _correctable(stored: DataFrame, updates: DataFrame, first_day) -> DataFrame:
    """Stored lines that ``updates`` name, as :func:`loaded_lines` gives them.
    Orders too old to be corrected from ``first_day`` on are not read."""
    recent = stored.where(F.col("order_date") >= F.date_sub(F.lit(first_day), CORRECTION_WINDOW_DAYS))
    named = recent.join(updates.select("sales_order_detail_id").distinct(), "sales_order_detail_id", "left_semi")
    return named.select("sales_order_detail_id", F.to_date("load_ts").alias("load_b"),
                        F.struct("sales_order_id", "product_id", *MEASURES,
                                 F.col("load_lsn").alias("cdc_lsn")).alias("ins"),
                        F.struct(*HEADER_FIELDS, "cdc_op").alias("hdr"))


class FactReplay:
    """The intermediate results of one replay of the fact load, reused by the
    fact itself and by its reports."""

    def __init__(self, details: DataFrame, headers: DataFrame, keep=None, stored: DataFrame | None = None,
                 first_day=None):
        """``keep(df, name)`` may materialise the folded lines, from which the
        fact and most reports are read.

        To carry on from a ``stored`` fact, pass the rows of
        :func:`carried_headers` and :func:`carried_lines` with the new ones,
        and the first new landing day. :meth:`fact` then returns only the
        lines that are new or offered a correction. Of the stored fact, only
        lines in the new rows' blocks of ids and recent orders are read.
        """
        keep = keep or (lambda df, name: df)
        self.details = details
        self.headers = headers
        self.known = None
        if stored is not None:
            new = named_blocks(details.where(F.col("ingest_date") >= F.lit(first_day)), "sales_order_detail_id")
            self.known = (stored.where(within_blocks("sales_order_detail_id", new))
                          .select("sales_order_detail_id", "order_date"))
        self.updates = distinct_updates(details)
        self.folded = keep(correction_log(loaded_lines(details, headers, self.known), self.updates), "corrected_lines")
        self.corrected = with_states(self.folded)
        self.loaded = self.corrected.select("sales_order_detail_id", "load_b", "ins", "hdr")
        if stored is not None:
            fresh = self.updates.where(F.col("ingest_date") >= F.lit(first_day))
            offered = correction_log(_correctable(stored, fresh, first_day), fresh)
            self.corrected = self.corrected.unionByName(with_states(keep(offered, "corrected_lines")))

    def fact(self) -> DataFrame:
        return fact_rows(self.corrected)

    def carried_headers(self) -> DataFrame:
        """Each order's last header change, deletes included, for the next run."""
        columns = [*HEADER_FIELDS, "cdc_lsn", "cdc_seq", "cdc_op", "ingest_date"]
        known = self.headers.where(F.col("cdc_op").isin(OP_DELETE, OP_INSERT, OP_UPDATE_AFTER)
                                   & F.col("sales_order_id").isNotNull())
        return (known.groupBy("sales_order_id")
                .agg(F.max_by(F.struct(*columns), F.struct("cdc_lsn", "cdc_seq", "cdc_op")).alias("h"))
                .select("sales_order_id", "h.*"))

    def carried_lines(self, last_day) -> DataFrame:
        """Line changes that runs after ``last_day`` need: the last insert of each
        waiting line, and the updates seen so far, so that none is judged twice.
        Updates of loaded lines carry the order date and go once it is too old for
        corrections."""
        waiting = (self.folded.where(F.col("load_b").isNull())
                   .select("sales_order_detail_id", "waits.*", F.lit(OP_INSERT).alias("cdc_op")))
        loaded = (self.loaded.select("sales_order_detail_id", F.col("hdr")["order_date"].alias("order_date"))
                  .unionByName(self.known)
                  .unionByName(self.details.where(F.col("order_date").isNotNull())
                               .select("sales_order_detail_id", "order_date"))
                  .groupBy("sales_order_detail_id").agg(F.max("order_date").alias("order_date"), F.lit(True).alias("loaded")))
        seen = (self.updates.join(loaded, "sales_order_detail_id", "left")
                .where(F.coalesce(_recent(F.col("order_date"), F.lit(last_day)), F.col("loaded").isNull()))
                .drop("loaded").withColumn("cdc_op", F.lit(OP_UPDATE_AFTER)))
        return waiting.unionByName(seen, allowMissingColumns=True)

    def load_counts(self) -> DataFrame:
        """Per landing day: lines loaded and lines corrected."""
        inserted = self.loaded.groupBy(F.col("load_b").alias("ingest_date")).agg(
            F.count("*").alias("rows_inserted"))
        updated = (self.corrected.select(F.explode("log").alias("e"))
                   .where(F.col("e")["applied"])
                   .groupBy(F.col("e")["jb"].alias("ingest_date"))
                   .agg(F.count("*").alias("rows_updated")))
        return inserted.join(updated, "ingest_date", "full").fillna(0, ["rows_inserted", "rows_updated"])

    def rejected_corrections(self) -> DataFrame:
        """Every distinct update image the load did not apply, with the reason."""
        log = (self.corrected.select("sales_order_detail_id", "hdr", F.explode("log").alias("e"))
               .select("sales_order_detail_id", F.col("e")["jb"].alias("jb"), "e.before", "e.best",
                       F.col("hdr")["order_date"].alias("order_date")))
        judged = judged_updates(self.updates, self.loaded).join(log, ["sales_order_detail_id", "jb"])
        before, best = F.col("before"), F.col("best")
        same = ((F.col("order_qty") == before["order_qty"]) & (F.col("unit_price") == before["unit_price"])
                & (F.col("unit_price_discount") == before["unit_price_discount"]))
        is_best = (F.col("cdc_lsn") == best["cdc_lsn"]) & (F.col("cdc_seq") == best["cdc_seq"])
        reason = (F.when(F.col("cdc_lsn") <= before["load_lsn"], "stale")
                  .when(~is_best, "superseded")
                  .when(~_recent(F.col("order_date"), F.col("jb")), "too old")
                  .when(same, "no change"))
        judged_rows = judged.select("sales_order_detail_id", "cdc_lsn", "cdc_seq",
                                    batch_id("jb").alias("batch_id"), reason.alias("reason"))
        never = (self.updates.join(self.loaded, "sales_order_detail_id", "left_anti")
                 .select("sales_order_detail_id", "cdc_lsn", "cdc_seq",
                         F.lit(None).cast("int").alias("batch_id"), F.lit("line never loaded").alias("reason")))
        return judged_rows.where(F.col("reason").isNotNull()).unionByName(never)

    def waiting_lines(self, batch_days: DataFrame) -> DataFrame:
        """Per batch day, the lines held back for want of a usable header."""
        loaded = F.min(F.when(F.col("ready") & F.col("usable"), F.col("b"))).over(Window.partitionBy("sales_order_detail_id"))
        waiting = (line_timeline(self.details, self.headers, self.known).withColumn("load_b", loaded)
                   .where(F.col("ready") & ~F.col("usable")
                          & (F.col("load_b").isNull() | (F.col("b") < F.col("load_b")))))
        spans = waiting.select(F.col("ins")["sales_order_id"].alias("sales_order_id"), "b", "next_b",
                               "first_insert_day", F.col("hdr").isNotNull().alias("deleted"))
        batches = batch_days.select(F.col("b").alias("day")).distinct()

        # Lines, by the day their first insert landed: the rows grow with days, not with orders.
        by_age = span_ends(spans, ["first_insert_day"], "b", "next_b", F.lit(1))
        age = Window.partitionBy("first_insert_day").orderBy("day")
        held = (by_age.select("first_insert_day", "day", F.sum("change").over(running(["first_insert_day"])).alias("lines"),
                              F.lead("day").over(age).alias("until"))
                .where(F.col("lines") > 0))
        # The last batch day closes spans still open; one scalar, read once.
        last_day = batches.agg(F.max("day")).first()[0]
        to_the_end = F.coalesce(F.date_sub("until", 1), F.lit(last_day))
        lines = (held.select("first_insert_day", "lines", F.explode(F.sequence("day", to_the_end)).alias("day"))
                 .groupBy("day").agg(F.sum("lines").alias("waiting_lines"),
                                     F.min("first_insert_day").alias("oldest_wait_date")))

        # An order counts once while any of its lines waits. All its lines see the same header.
        order = ["sales_order_id", "deleted"]
        changes = (merged_ends(span_ends(spans, order, "b", "next_b", F.lit(1)), order).groupBy("day")
                   .agg(F.sum("change").alias("orders"), F.sum(F.when(F.col("deleted"), F.col("change"))).alias("deleted")))
        so_far = running([])
        orders = (batches.join(changes, "day", "full")
                  .select("day", F.sum("orders").over(so_far).alias("waiting_orders"),
                          F.coalesce(F.sum("deleted").over(so_far), F.lit(0)).alias("deleted_orders")))
        return (lines.join(batches, "day").join(orders, "day")
                .select(batch_id("day").alias("batch_id"), "waiting_lines", "waiting_orders",
                        "deleted_orders", "oldest_wait_date"))


def replay_fact(details: DataFrame, headers: DataFrame) -> DataFrame:
    """The silver fact after applying every landing day in order."""
    return FactReplay(details, headers).fact()


def empty_fact(spark) -> DataFrame:
    """A fact with no rows, in the stored layout."""
    money, whole = T.DecimalType(19, 4), T.LongType()
    types = {"sales_order_detail_id": whole, "sales_order_id": whole, "customer_id": whole, "product_id": whole,
             "order_date": T.DateType(), "ship_date": T.DateType(), "due_date": T.DateType(),
             "order_qty": T.ShortType(), "unit_price": money, "unit_price_discount": money, "line_total": money,
             "territory_id": T.IntegerType(), "load_lsn": T.BinaryType(), "load_ts": T.TimestampNTZType(),
             "batch_id": T.IntegerType(), "cdc_op": T.IntegerType()}
    return spark.createDataFrame([], T.StructType([T.StructField(c, types[c]) for c in FACT_COLUMNS]))
