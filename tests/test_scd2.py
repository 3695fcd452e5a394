"""Type 2 merges: the single-pass replay against a row-by-row replay, the
incremental one-batch merge against the replay, and the invariants."""

import os

import pytest
from pyspark.sql import functions as F

from bruteforce import load_rows, replay_dimension
from tidemart.operators import scd2
from tidemart.schemas import CUSTOMER, PRODUCT
from tidemart.sources.tables import read_feed, table_path

KEYS = ["valid_from", "valid_to", "is_current", "load_lsn", "load_ts", "batch_id"]


def _as_set(rows, columns):
    return sorted(tuple(str(r[c]) for c in columns) for r in rows)


@pytest.mark.parametrize("spec", [PRODUCT, CUSTOMER], ids=["product", "customer"])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_replay_matches_row_by_row(spark, data_dir, spec, folder):
    root = os.path.join(data_dir, folder)
    rows = load_rows(table_path(root, spec.name))
    expected, audit = replay_dimension(rows, spec.key, spec.columns, list(spec.tracked))
    events = scd2.replay_events(read_feed(spark, root, spec.name), spec)
    got = [r.asDict() for r in scd2.versions_from_events(events, spec).collect()]
    cols = spec.columns + KEYS
    assert _as_set(got, cols) == _as_set(expected, cols)
    counts = {r["ingest_date"]: r for r in scd2.merge_counts(events).collect()}
    for bid, ins, dele, closed in audit:
        day = next((d for d in counts if d.year * 10000 + d.month * 100 + d.day == bid), None)
        got_counts = (0, 0, 0) if day is None else (
            counts[day]["rows_inserted"], counts[day]["rows_deleted"], counts[day]["rows_closed"])
        assert got_counts == (ins, dele, closed), bid


def test_invariants(spark, small_dir):
    dim = scd2.replay_history(read_feed(spark, small_dir, "product_cdc"), PRODUCT)
    assert dim.groupBy("product_id").agg(F.count_if("is_current").alias("n")).where("n > 1").count() == 0
    a, b = dim.alias("a"), dim.alias("b")
    overlaps = a.join(b, (F.col("a.product_id") == F.col("b.product_id"))
                      & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.col("b.valid_from") < F.col("a.valid_to")))
    assert overlaps.count() == 0


def test_incremental_merge_equals_replay(spark, odd_dir):
    all_days = read_feed(spark, odd_dir, "customer_cdc").select("ingest_date").distinct()
    days = sorted(r[0] for r in all_days.collect())[:12]
    feed = read_feed(spark, odd_dir, "customer_cdc").where(F.col("ingest_date") <= days[-1]).cache()
    dim = scd2.empty_dimension(spark, CUSTOMER)
    for day in days:
        events = scd2.replay_events(feed.where(F.col("ingest_date") == day), CUSTOMER, dim)
        dim = scd2.extend_versions(dim, events, CUSTOMER).checkpoint()
    # replaying the last batch again changes nothing
    events = scd2.replay_events(feed.where(F.col("ingest_date") == days[-1]), CUSTOMER, dim)
    again = scd2.extend_versions(dim, events, CUSTOMER)
    assert events.count() == 0
    full = scd2.replay_history(feed, CUSTOMER)
    cols = CUSTOMER.columns + KEYS
    expected = _as_set([r.asDict() for r in full.collect()], cols)
    assert _as_set([r.asDict() for r in dim.collect()], cols) == expected
    assert _as_set([r.asDict() for r in again.collect()], cols) == expected
