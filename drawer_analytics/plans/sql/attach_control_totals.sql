-- Each drawer with the till's control reading, unchanged.
WITH drawers AS (SELECT store, pay_date AS dt, workstation_id AS ws FROM inv_pay
  UNION SELECT store, date_sent, ship_dest FROM invoice
  UNION SELECT store, pay_date, wsid FROM pay_out
  UNION SELECT store, act_date, ws FROM action_log)
SELECT d.store, d.dt, d.ws, c.net_sales AS ctl_net_sales, c.tax_1 AS ctl_tax1, c.tax_2 AS ctl_tax2,
       c.total_sales AS ctl_total_sales
FROM drawers d LEFT JOIN control_totals c ON c.store = d.store AND c.dt = d.dt AND c.ws = d.ws
