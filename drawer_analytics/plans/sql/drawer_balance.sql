-- Cash that should be in each drawer, and the total with debit and credit.
-- shared: drawer_totals
SELECT store, dt, ws, CAST(cash - line_amt AS DECIMAL(19,4)) AS cash_in_drawer,
       CAST(cash - line_amt + debit + credit AS DECIMAL(19,4)) AS total_in_drawer FROM t
