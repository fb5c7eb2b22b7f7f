-- Computed net sales and taxes against the till's reading.
-- shared: drawer_totals
-- shared: summary_rows
SELECT s.store, s.dt, s.ws, s.net_sales, s.tax1, s.tax2, c.net_sales AS ctl_net_sales, c.tax_1 AS ctl_tax1,
       c.tax_2 AS ctl_tax2, c.total_sales AS ctl_total_sales,
       CAST(s.net_sales - c.net_sales AS DECIMAL(19,4)) AS net_sales_diff, CAST(s.tax1 - c.tax_1 AS DECIMAL(19,4)) AS tax1_diff,
       CAST(s.tax2 - c.tax_2 AS DECIMAL(19,4)) AS tax2_diff, CAST(s.net_sales + s.tax1 + s.tax2 - c.total_sales AS DECIMAL(19,4)) AS total_diff
FROM s JOIN control_totals c ON c.store = s.store AND c.dt = s.dt AND c.ws = s.ws
