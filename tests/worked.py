"""The hand-worked drawer: small fact tables built in the tests.

One drawer, store S1 on 2014-01-04 at workstation 01, with two cashiers, a
split payout voucher, four invoices (two at the opening minute) and five
operator actions including an unknown code. The rows are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from drawer_analytics.sources.schemas import TABLES

DAY = dt.date(2014, 1, 4)
LOADED = dt.datetime(2014, 1, 5, 3, 0, 0)


def at(hh, mm, ss):
    return dt.datetime(2014, 1, 4, hh, mm, ss)


def facts(spark, store="S1", day=DAY, ws="01"):
    pays = [("E1", "Cash", "1000.00", "0.02"), ("E1", "Cash", "234.55", "-0.01"),
            ("E1", "Debit", "200.00", "0"), ("E1", "Coupon", "10.00", "0"),
            ("E2", "Credit", "300.25", "0"), ("E2", "Gift", "5.00", "0")]
    inv_pay = [(i + 1, 100 + i, store, day, ws, e, m, D(a), D(r), LOADED)
               for i, (e, m, a, r) in enumerate(pays)]
    pay_out = [(1, 900, store, day, ws, "E1", D("20.00"), D("34.55"), "float", LOADED),
               (2, 900, store, day, ws, "E1", D("14.55"), D("34.55"), "float", LOADED)]
    invoice = [(100, store, day, ws, "E2", at(8, 5, 9), D("100.00"), D("5.00"), LOADED),
               (101, store, day, ws, "E1", at(8, 5, 9), D("50.00"), D("0"), LOADED),
               (102, store, day, ws, "E1", at(12, 0, 0), D("25.50"), D("1.25"), LOADED),
               (103, store, day, ws, "E2", at(17, 30, 0), D("0"), D("0"), LOADED)]
    acts = [("E1", "1", "3.00"), ("E1", "1", "2.00"), ("E1", "2", "-12.50"), ("E2", "9", "1.25"),
            ("E3", "7", "9.99")]
    action_log = [(i + 1, store, day, ws, e, c, D(a), at(9, i, 0), LOADED)
                  for i, (e, c, a) in enumerate(acts)]
    return [spark.createDataFrame(rows, TABLES[name]) for name, rows in
            (("inv_pay", inv_pay), ("invoice", invoice), ("pay_out", pay_out),
             ("action_log", action_log))]


def settings(spark, rows):
    return spark.createDataFrame(rows, TABLES["system_parm"])
