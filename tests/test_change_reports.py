"""Reports on the change feeds against plain Python over every row."""

from collections import Counter, defaultdict

from bruteforce import batch_id, load_rows
from tidemart.plans import changes
from tidemart.schemas import FEEDS
from tidemart.sources.tables import table_path

REQUIRED = ["sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount",
            "line_total"]


def first_null(row):
    return next((f"NULL {c}" for c in REQUIRED if row[c] is None), None)


def test_late_changes_follow_a_newer_one_that_landed_on_an_earlier_day(spark, odd_dir):
    want = {}
    for feed, spec in FEEDS.items():
        rows = [r for r in load_rows(table_path(odd_dir, feed)) if r[spec.key] is not None]
        newest = defaultdict(dict)  # per key, the greatest position of each landing day
        for r in rows:
            days = newest[r[spec.key]]
            days[r["ingest_date"]] = max(days.get(r["ingest_date"], b""), r["cdc_lsn"])
        late = defaultdict(list)
        for r in rows:
            if any(day < r["ingest_date"] and lsn > r["cdc_lsn"] for day, lsn in newest[r[spec.key]].items()):
                late[feed, r["ingest_date"]].append(r[spec.key])
        want |= {k: (len(keys), len(set(keys))) for k, keys in late.items()}
    got = {(r.table_name, r.ingest_date): (r.stale_rows, r.stale_keys)
           for r in changes.late_change_report(spark, odd_dir).collect()}
    assert got == want and want


def test_lines_with_a_missing_value_are_set_aside_and_counted_by_reason(spark, odd_dir):
    rejected = [(r, first_null(r)) for r in load_rows(table_path(odd_dir, "order_detail_cdc")) if first_null(r)]
    columns = ["sales_order_detail_id", "sales_order_id", "cdc_lsn", "cdc_op", "ingest_date"]
    got = Counter((*[bytes(r[c]) if c == "cdc_lsn" else r[c] for c in columns], r.reason)
                  for r in changes.quarantine_invalid_lines(spark, odd_dir).collect())
    assert got == Counter((*[r[c] for c in columns], reason) for r, reason in rejected) and got

    log = changes.load_error_summary(spark, odd_dir).collect()
    assert ({(r.batch_id, r.error_message): r.row_count for r in log}
            == Counter((batch_id(r["ingest_date"]), reason) for r, reason in rejected))
    assert {(r.process_name, r.table_name) for r in log} == {("silver.load_fact_sales_order", "order_detail_cdc")}


def test_unprocessed_changes_are_numbered_in_log_order(spark, odd_dir):
    rows = sorted(load_rows(table_path(odd_dir, "product_cdc")),
                  key=lambda r: (r["cdc_lsn"], r["cdc_seq"], r["cdc_op"]))
    mark = rows[len(rows) // 2]["cdc_lsn"]
    above = [r for r in rows if r["cdc_lsn"] > mark]
    got = sorted(changes.unprocessed_changes(spark, odd_dir, mark.hex()).collect())
    assert [r.position for r in got] == list(range(1, len(above) + 1))
    assert ([(bytes(r.cdc_lsn), bytes(r.cdc_seq), r.cdc_op) for r in got]
            == [(r["cdc_lsn"], r["cdc_seq"], r["cdc_op"]) for r in above])
