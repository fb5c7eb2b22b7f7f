"""Views of the chain compared with plain Python over tables with nulls and repeated rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal
from math import ceil

import pyarrow.parquet as pq
import pytest

from drawer_analytics.plans import jobs

from .compare import _norm, rows_of

UTC = dt.timezone.utc
ZERO = Decimal(0)


@pytest.fixture(scope="module")
def rows(odd_dir):
    """Distinct rows of a table as dictionaries."""
    def read(name: str) -> list[dict]:
        table = pq.read_table(os.path.join(odd_dir, f"{name}.parquet")).to_pylist()
        return [dict(zip(table[0], row)) for row in dict.fromkeys(tuple(r.values()) for r in table)]
    return read


def grouped(lines, *keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for line in lines:
        groups[tuple(line[k] for k in keys)].append(line)
    return groups


def total(lines, *columns) -> Decimal:
    return sum((line[c] or ZERO for line in lines for c in columns), ZERO)


def retail(lines) -> Decimal:
    return total([p for p in lines if p["method"] != "Coupon"], "pay_amt")


def same(found, want) -> None:
    want = Counter(tuple(map(_norm, row)) for row in want)
    assert want and rows_of(found) == want


def test_control_variance(spark, odd_dir, rows):
    paid = grouped(rows("inv_pay"), "store", "pay_date", "workstation_id")
    billed = grouped(rows("invoice"), "store", "date_sent", "ship_dest")
    known = (set(paid) | set(billed) | set(grouped(rows("pay_out"), "store", "pay_date", "wsid"))
             | set(grouped(rows("action_log"), "store", "act_date", "ws")))
    want = []
    for c in rows("control_totals"):
        drawer = c["store"], c["dt"], c["ws"]
        if drawer in known:
            lines, invoices = paid.get(drawer, []), billed.get(drawer, [])
            taxes = total(invoices, "tax1"), total(invoices, "tax2")
            net = retail(lines) - total(lines, "payment_discount") - sum(taxes)
            read = [c[k] for k in ("net_sales", "tax_1", "tax_2", "total_sales")]
            own = [net, *taxes, net + sum(taxes)]
            want.append((*drawer, *own[:3], *read, *(None if r is None else o - r for o, r in zip(own, read))))
    same(jobs.control_variance(spark, odd_dir), want)


def test_top_refund_operators(spark, odd_dir, rows):
    refunds = [a for a in rows("action_log") if a["action"] == "2" and a["operator_id"] is not None]
    by_store = defaultdict(list)
    for (store, emp), lines in grouped(refunds, "store", "operator_id").items():
        by_store[store].append((total(lines, "affected_amt"), -len(lines), emp))
    same(jobs.top_refund_operators(spark, odd_dir), [
        (store, i + 1, emp, -n, -amount) for store, found in by_store.items()
        for i, (amount, n, emp) in enumerate(sorted(found)[:5])])


def test_pending_requests(spark, odd_dir, rows):
    waiting = sorted((r for r in rows("report_queue") if r["status"] == "waiting"),
                     key=lambda r: (r["submitted_at"], r["id"]))
    for n in (3, 100):
        same(jobs.pending_requests(spark, odd_dir, n), [
            (i + 1, *(r[k] for k in ("id", "store", "dt", "ws", "type", "submitted_at")))
            for i, r in enumerate(waiting[:n])])


def test_replaced_store_days(spark, odd_dir, rows, tmp_path):
    loaded, changed = dt.datetime(2026, 11, 20, tzinfo=UTC), dt.date(2026, 11, 15)
    invoices = [i for i in rows("invoice") if i["date_sent"] >= changed or i["loaded_at"] < loaded]
    want = []
    for drawer, lines in grouped(invoices, "store", "date_sent", "ship_dest").items():
        times = [i["invoice_time"] for i in lines if i["invoice_time"]]
        taxes = [total(lines, t) if any(i[t] is not None for i in lines) else None for t in ("tax1", "tax2")]
        want.append((*drawer, len(lines), min(times).strftime("%H:%M:%S") if times else None, *taxes))
    same(jobs.stage_replace(spark, odd_dir, str(tmp_path)).select(
        "store", "dt", "ws", "num_txn", "start_time", "tax1", "tax2"), want)


def test_appended_batches(spark, odd_dir, rows, tmp_path):
    lines = [p | {"batch": 1 + (p["loaded_at"] >= dt.datetime(2026, 11, 30, tzinfo=UTC))} for p in rows("inv_pay")]
    groups = grouped(lines, "batch", "store", "pay_date", "workstation_id", "emp_num", "method")
    same(jobs.stage_append(spark, odd_dir, str(tmp_path)).select(
        "batch", "store", "dt", "ws", "emp", "method", "pay_amt"), [
        (*key, total(found, "pay_amt") if any(p["pay_amt"] is not None for p in found) else None)
        for key, found in groups.items()])


def test_hourly_sales(spark, odd_dir, rows):
    hours = {i["invoice_no"]: i["invoice_time"] and i["invoice_time"].hour for i in rows("invoice")}
    billed = grouped([i | {"hour": hours[i["invoice_no"]]} for i in rows("invoice")], "store", "date_sent", "hour")
    paid = grouped([p | {"hour": hours.get(p["invoice_no"])} for p in rows("inv_pay")], "store", "pay_date", "hour")
    same(jobs.hourly_sales(spark, odd_dir), [
        (*key, len(billed.get(key, [])),
         len({i["ship_dest"] for i in billed.get(key, [])} - {None}), retail(paid.get(key, [])))
        for key in billed.keys() | paid.keys()])


def test_incomplete_drawers(spark, odd_dir, rows):
    printed = dt.datetime(2026, 11, 30, tzinfo=UTC)

    def arrived(table, *drawer):
        return [((r["invoice_no"], *(r[k] for k in drawer)), r) for r in rows(table) if r["loaded_at"] < printed]

    billed = arrived("invoice", "store", "date_sent", "ship_dest")
    paid = arrived("inv_pay", "store", "pay_date", "workstation_id")
    # A null workstation equals nothing.
    bills, pays = ({key for key, _ in found if None not in key} for found in (billed, paid))
    open_drawers = defaultdict(lambda: [0, ZERO, 0, ZERO])
    for at, found, others, columns in ((0, billed, pays, ("tax1", "tax2")), (2, paid, bills, ("pay_amt",))):
        for key, row in found:
            if key not in others:
                open_drawers[key[1:]][at] += 1
                open_drawers[key[1:]][at + 1] += total([row], *columns)
    same(jobs.incomplete_drawers(spark, odd_dir), [(*key, *v) for key, v in open_drawers.items()])


def test_request_service_times(spark, odd_dir, rows):
    events = grouped(rows("queue_events"), "request_id")
    days = defaultdict(list)
    for r in rows("report_queue"):
        own = events.get((r["id"],), [])
        status = max(own, key=lambda e: e["seq"])["status"] if own else r["status"]
        run, done = (min((e["ts"] for e in own if e["status"] == s), default=None) for s in ("running", "completed"))
        days[r["submitted_at"].date()].append((status, run and (run - r["submitted_at"]).total_seconds(),
                                               run and done and (done - run).total_seconds()))

    def percentile(values, share):
        values = sorted(v for v in values if v is not None)
        return values[ceil(len(values) * share / 100) - 1] if values else None

    want = {day: (len(found), *(sum(f[0] == s for f in found) for s in ("waiting", "running", "completed")),
                  *(percentile([f[i] for f in found], p) for i in (1, 2) for p in (50, 95)))
            for day, found in days.items()}
    got = {r[0]: tuple(r[1:]) for r in jobs.request_service_times(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for day, values in want.items():
        assert got[day] == pytest.approx(values), day


def test_method_variants(spark, odd_dir, rows):
    names = ("Cash", "Debit", "Credit", "Coupon")
    lines = [p | {"canonical": p["method"].strip(" ").capitalize()} for p in rows("inv_pay")
             if p["method"] is not None and p["method"] not in names]
    groups = grouped([p for p in lines if p["canonical"] in names], "store", "pay_date", "canonical")
    found = jobs.method_variants(spark, odd_dir)
    assert rows_of(found) == Counter(tuple(map(_norm, (
        *key, len(lines), total(lines, "pay_amt"), "|".join(sorted({p["method"] for p in lines})))))
        for key, lines in groups.items())


def test_load_delays(spark, odd_dir, rows):
    days = {"inv_pay": "pay_date", "invoice": "date_sent", "pay_out": "pay_date", "action_log": "act_date"}
    counts = Counter(
        (fact, r["store"], r[day], (r["loaded_at"].date() - r[day]).days if r[day] else None)
        for fact, day in days.items() for r in rows(fact))
    same(jobs.load_delays(spark, odd_dir), [(*key, n) for key, n in counts.items()])


def test_payout_reasons(spark, odd_dir, rows):
    lines = [p | {"reason": p["reason"] and p["reason"].strip(" ").lower()} for p in rows("pay_out")]
    same(jobs.payout_reasons(spark, odd_dir), [
        (*key, len({p["voucher_no"] for p in found}), len(found), total(found, "line_amt"),
         min(p["pay_date"] for p in found), max(p["pay_date"] for p in found))
        for key, found in grouped(lines, "store", "reason").items()])
