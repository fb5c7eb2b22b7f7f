-- Who rang each drawer's earliest invoice; smallest non-null number on ties.
WITH f AS (
  SELECT store, date_sent, ship_dest, min(invoice_time) AS first_time
  FROM invoice WHERE invoice_time IS NOT NULL
  GROUP BY store, date_sent, ship_dest)
SELECT f.store, f.date_sent AS dt, f.ship_dest AS ws, f.first_time, min(v.emp_num) AS first_emp
FROM f JOIN invoice v
  ON v.store = f.store AND v.date_sent = f.date_sent AND v.ship_dest = f.ship_dest
 AND v.invoice_time = f.first_time
GROUP BY f.store, f.date_sent, f.ship_dest, f.first_time
