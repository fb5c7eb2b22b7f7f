-- Invoice stats staged before 2026-11-20 loads, store-days from 2026-11-15 replaced by full data.
WITH early AS (SELECT store, date_sent AS dt, ship_dest AS ws, count(*) AS num_txn,
         strftime(timezone('UTC', min(invoice_time)), '%H:%M:%S') AS start_time,
         CAST(sum(tax1) AS DECIMAL(19,4)) AS tax1, CAST(sum(tax2) AS DECIMAL(19,4)) AS tax2
  FROM invoice WHERE loaded_at < TIMESTAMPTZ '2026-11-20 00:00:00+00' GROUP BY 1, 2, 3),
all_rows AS (SELECT store, date_sent AS dt, ship_dest AS ws, count(*) AS num_txn,
         strftime(timezone('UTC', min(invoice_time)), '%H:%M:%S') AS start_time,
         CAST(sum(tax1) AS DECIMAL(19,4)) AS tax1, CAST(sum(tax2) AS DECIMAL(19,4)) AS tax2
  FROM invoice  GROUP BY 1, 2, 3)
SELECT * FROM early WHERE dt < DATE '2026-11-15'
UNION ALL SELECT * FROM all_rows WHERE dt >= DATE '2026-11-15'
