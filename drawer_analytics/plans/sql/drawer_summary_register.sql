-- Register-profile measures with the till's control totals alongside.
-- shared: drawer_totals
SELECT t.store, t.dt, t.ws, CAST(cash + debit + credit AS DECIMAL(19,4)) AS total_payment, CAST(line_amt AS DECIMAL(19,4)) AS payout,
       CAST(-refund_amount AS DECIMAL(19,4)) AS refund_amount,
       c.net_sales AS ctl_net_sales, c.tax_1 AS ctl_tax1, c.tax_2 AS ctl_tax2, c.total_sales AS ctl_total_sales
FROM t LEFT JOIN control_totals c ON c.store = t.store AND c.dt = t.dt AND c.ws = t.ws
