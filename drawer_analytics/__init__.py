"""Cash-drawer reconciliation for a retail chain, on Spark.

A drawer is one ``(store, business date, workstation)``. From the tills'
tender lines, invoices, payouts and operator actions this package computes,
for every drawer at once, the end-of-day summary a store manager prints:
tenders per cashier, net cash after payouts, taxes, cash rounding, coupons,
net sales and the deletes, refunds, voids and discounts of each operator.

Everything is a DataFrame transformation over whole tables: nothing loops
over drawers on the driver and nothing collects rows.

Subpackages:

``sources``    declared schemas, readers and writers (staging, JSON, text).
``functions``  column expressions: money text, dates, padding, XML escaping.
``operators``  aggregates, rollups, pivots and nesting over drawer keys.
``plans``      profiles, the drawer summary, documents, receipts, requests,
               refresh jobs and the named jobs of ``(spark, data_dir)``.
``streaming``  Structured Streaming versions of the summary and request log.
"""

K = ("store", "dt", "ws")
"""Drawer key: store code, business date and workstation."""
