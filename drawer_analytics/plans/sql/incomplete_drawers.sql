-- Invoices without tender lines and tender lines without invoices, per drawer.
WITH i AS (SELECT DISTINCT * FROM invoice WHERE loaded_at < TIMESTAMPTZ '2026-11-30 00:00:00+00'),
p AS (SELECT DISTINCT * FROM inv_pay WHERE loaded_at < TIMESTAMPTZ '2026-11-30 00:00:00+00'),
open_rows AS (
  SELECT store, date_sent AS dt, ship_dest AS ws, 1 AS ni,
         coalesce(tax1, 0) + coalesce(tax2, 0) AS tax, 0 AS np, 0 AS amt
  FROM i WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.invoice_no = i.invoice_no AND p.store = i.store
                           AND p.pay_date = i.date_sent AND p.workstation_id = i.ship_dest)
  UNION ALL
  SELECT store, pay_date, workstation_id, 0, 0, 1, coalesce(pay_amt, 0)
  FROM p WHERE NOT EXISTS (SELECT 1 FROM i WHERE p.invoice_no = i.invoice_no AND p.store = i.store
                           AND p.pay_date = i.date_sent AND p.workstation_id = i.ship_dest))
SELECT store, dt, ws, sum(ni)::BIGINT AS untendered, sum(tax)::DECIMAL(19,4) AS untendered_tax,
       sum(np)::BIGINT AS uninvoiced, sum(amt)::DECIMAL(19,4) AS uninvoiced_amt
FROM open_rows GROUP BY ALL
