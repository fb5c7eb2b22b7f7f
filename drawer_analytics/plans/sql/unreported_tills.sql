-- Unbroken series of a store's trading days without any row from a till that reported before.
WITH drawers AS (SELECT store, pay_date AS dt, workstation_id AS ws FROM inv_pay
  UNION SELECT store, date_sent, ship_dest FROM invoice
  UNION SELECT store, pay_date, wsid FROM pay_out
  UNION SELECT store, act_date, ws FROM action_log),
days AS (SELECT store, dt, row_number() OVER (PARTITION BY store ORDER BY dt) AS n
  FROM (SELECT DISTINCT store, dt FROM drawers)),
tills AS (SELECT store, ws, min(dt) AS since, max(dt) AS until FROM drawers GROUP BY ALL),
silent AS (SELECT t.store, t.ws, d.dt, t.until,
    d.n - row_number() OVER (PARTITION BY t.store, t.ws ORDER BY d.dt) AS series
  FROM tills t JOIN days d ON d.store = t.store AND d.dt > t.since
  WHERE NOT EXISTS (SELECT 1 FROM drawers x WHERE x.store = t.store AND x.ws = t.ws AND x.dt = d.dt))
SELECT store, ws, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days, max(dt) < any_value(until) AS resumed
FROM silent GROUP BY store, ws, series
