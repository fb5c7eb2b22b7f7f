-- Invoice count, first invoice time and tax totals per drawer.
SELECT store, date_sent AS dt, ship_dest AS ws, count(*) AS num_txn,
       strftime(timezone('UTC', min(invoice_time)), '%H:%M:%S') AS start_time,
       CAST(sum(tax1) AS DECIMAL(19,4)) AS tax1, CAST(sum(tax2) AS DECIMAL(19,4)) AS tax2
FROM invoice
GROUP BY store, date_sent, ship_dest
