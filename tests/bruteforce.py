"""Plain-Python, one-batch-at-a-time versions of the silver loads.

They follow the written rules literally, row by row, and are only used on
small inputs to check the set-based Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

OPEN_END = dt.datetime(9999, 12, 31)


def load_rows(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        if "ingest_ts" in r:
            r["ingest_date"] = r["ingest_ts"].date()
    return rows


def batch_time(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 2, 0)


def batch_id(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def _distinct(rows):
    seen, out = set(), []
    for r in rows:
        k = tuple(sorted((a, str(b)) for a, b in r.items()))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _norm(value, default):
    if value is None:
        return default
    if isinstance(value, Decimal):
        return Decimal(value)
    return value


def replay_dimension(rows: list[dict], key: str, columns: list[str], tracked: list[tuple[str, object]]):
    """Apply each landing day in order to an empty Type 2 dimension."""
    versions: dict[object, list[dict]] = {}
    audit = []
    for day in sorted({r["ingest_date"] for r in rows}):
        t = batch_time(day)
        todays = _distinct([r for r in rows if r["ingest_date"] == day
                            and r["cdc_op"] in (1, 2, 4) and r[key] is not None])
        groups: dict[object, list[dict]] = {}
        for r in todays:
            groups.setdefault(r[key], []).append(r)
        inserted = deleted = closed = 0
        for k, grp in groups.items():
            hist = versions.setdefault(k, [])
            thr = max((v["load_lsn"] for v in hist), default=None)
            rem = [r for r in grp if thr is None or r["cdc_lsn"] > thr]
            if not rem:
                continue
            img = max(rem, key=lambda r: (r["cdc_lsn"], r["cdc_seq"], r["cdc_op"]))
            cur = next((v for v in hist if v["is_current"]), None)

            def close(v):
                v.update(valid_to=t, is_current=False, batch_id=batch_id(day))

            def open_version():
                v = {c: img[c] for c in columns}
                v.update(valid_from=t, valid_to=OPEN_END, is_current=True,
                         load_lsn=img["cdc_lsn"], load_ts=t, batch_id=batch_id(day))
                hist.append(v)

            if img["cdc_op"] == 1:
                if cur is not None:
                    close(cur)
                    deleted += 1
                    closed += 1
            elif cur is None:
                if any(r["cdc_op"] == 2 for r in rem):
                    open_version()
                    inserted += 1
            elif any(r["cdc_op"] != 2 for r in rem):
                if any(_norm(img[c], d) != _norm(cur[c], d) for c, d in tracked):
                    close(cur)
                    open_version()
                    inserted += 1
                    closed += 1
        audit.append((batch_id(day), inserted, deleted, closed))
    out = [v | {key: k} for k, hist in versions.items() for v in hist]
    return out, audit


def replay_fact(details: list[dict], headers: list[dict]):
    """Apply each landing day in order to an empty silver fact.

    Returns the fact rows, per-day (inserted, updated) counts, per-day
    waiting lines and the rejected corrections.
    """
    days = sorted({r["ingest_date"] for r in details} | {r["ingest_date"] for r in headers})
    fact: dict[int, dict] = {}
    counts, waiting, rejected = {}, {}, []
    hdr, ins, first_day, pending = {}, {}, {}, {}
    h_by_day, d_by_day = {}, {}
    for r in _distinct(headers):
        h_by_day.setdefault(r["ingest_date"], []).append(r)
    for r in _distinct(details):
        d_by_day.setdefault(r["ingest_date"], []).append(r)
    for day in days:
        t = batch_time(day)
        for r in h_by_day.get(day, []):
            k = r["sales_order_id"]
            if r["cdc_op"] not in (1, 2, 4) or k is None:
                continue
            if k not in hdr or (r["cdc_lsn"], r["cdc_seq"], r["cdc_op"]) > (
                    hdr[k]["cdc_lsn"], hdr[k]["cdc_seq"], hdr[k]["cdc_op"]):
                hdr[k] = r
        for r in d_by_day.get(day, []):
            k = r["sales_order_detail_id"]
            if k is None:
                continue
            if r["cdc_op"] == 4:
                pending.setdefault(k, []).append(r)
            if r["cdc_op"] != 2:
                continue
            first_day[k] = min(first_day.get(k, r["ingest_date"]), r["ingest_date"])
            if k not in ins or (r["cdc_lsn"], r["cdc_seq"]) > (ins[k]["cdc_lsn"], ins[k]["cdc_seq"]):
                ins[k] = r
        inserted = updated = 0
        wait_lines, wait_orders, del_orders, oldest = 0, set(), set(), None
        for k, img in ins.items():
            if k in fact or img["product_id"] is None:
                continue
            h = hdr.get(img["sales_order_id"])
            if h is None or h["cdc_op"] == 1:
                wait_lines += 1
                wait_orders.add(img["sales_order_id"])
                if h is not None:
                    del_orders.add(img["sales_order_id"])
                oldest = first_day[k] if oldest is None else min(oldest, first_day[k])
                continue
            fact[k] = {
                "sales_order_detail_id": k, "sales_order_id": img["sales_order_id"],
                "customer_id": h["customer_id"], "product_id": img["product_id"],
                "order_date": h["order_date"], "ship_date": h["ship_date"], "due_date": h["due_date"],
                "order_qty": img["order_qty"], "unit_price": img["unit_price"],
                "unit_price_discount": img["unit_price_discount"], "line_total": img["line_total"],
                "territory_id": h["territory_id"], "load_lsn": img["cdc_lsn"], "load_ts": t,
                "batch_id": batch_id(day), "cdc_op": 2,
            }
            inserted += 1
        by_line = {k: pending.pop(k) for k in list(pending) if k in fact}
        for k, imgs in by_line.items():
            row = fact[k]
            fresh = [r for r in imgs if r["cdc_lsn"] > row["load_lsn"]]
            best = max(fresh, key=lambda r: (r["cdc_lsn"], r["cdc_seq"])) if fresh else None
            recent = dt.datetime.combine(row["order_date"], dt.time()) >= t - dt.timedelta(days=7)
            before = dict(row)
            for r in imgs:
                if r["cdc_lsn"] <= before["load_lsn"]:
                    reason = "stale"
                elif r is not best:
                    reason = "superseded"
                elif not recent:
                    reason = "too old"
                elif all(r[c] == before[c] for c in ("order_qty", "unit_price", "unit_price_discount")):
                    reason = "no change"
                else:
                    reason = None
                if reason:
                    rejected.append((k, r["cdc_lsn"], r["cdc_seq"], batch_id(day), reason))
            if best is not None and recent and any(
                    best[c] != row[c] for c in ("order_qty", "unit_price", "unit_price_discount")):
                for c in ("order_qty", "unit_price", "unit_price_discount", "line_total"):
                    row[c] = best[c]
                row.update(load_lsn=best["cdc_lsn"], load_ts=t, batch_id=batch_id(day))
                updated += 1
        counts[batch_id(day)] = (inserted, updated)
        if wait_lines:
            waiting[batch_id(day)] = (wait_lines, len(wait_orders), len(del_orders), oldest)
    seen = set()
    for r in details:
        if r["cdc_op"] == 4 and r["sales_order_detail_id"] is not None and r["sales_order_detail_id"] not in fact:
            ident = (r["sales_order_detail_id"], r["cdc_lsn"], r["cdc_seq"])
            if ident not in seen:
                seen.add(ident)
                rejected.append((*ident, None, "line never loaded"))
    return list(fact.values()), counts, waiting, rejected
