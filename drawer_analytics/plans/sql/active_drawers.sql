-- Every drawer seen in any fact, with a flag per fact table.
WITH drawers AS (SELECT store, pay_date AS dt, workstation_id AS ws FROM inv_pay
  UNION SELECT store, date_sent, ship_dest FROM invoice
  UNION SELECT store, pay_date, wsid FROM pay_out
  UNION SELECT store, act_date, ws FROM action_log)
SELECT d.store, d.dt, d.ws,
  EXISTS (SELECT 1 FROM inv_pay x WHERE x.store = d.store AND x.pay_date = d.dt AND x.workstation_id = d.ws) AS in_inv_pay,
  EXISTS (SELECT 1 FROM invoice x WHERE x.store = d.store AND x.date_sent = d.dt AND x.ship_dest = d.ws) AS in_invoice,
  EXISTS (SELECT 1 FROM pay_out x WHERE x.store = d.store AND x.pay_date = d.dt AND x.wsid = d.ws) AS in_pay_out,
  EXISTS (SELECT 1 FROM action_log x WHERE x.store = d.store AND x.act_date = d.dt AND x.ws = d.ws) AS in_action_log
FROM drawers d
