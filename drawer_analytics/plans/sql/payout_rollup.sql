-- Negated payout per cashier and for all cashiers of the drawer.
SELECT store, pay_date AS dt, wsid AS ws, false AS is_total, cashier AS emp,
       CAST(-sum(line_amt) AS DECIMAL(19,4)) AS payout
FROM pay_out GROUP BY store, pay_date, wsid, cashier
UNION ALL
SELECT store, pay_date, wsid, true, NULL, CAST(-sum(line_amt) AS DECIMAL(19,4))
FROM pay_out GROUP BY store, pay_date, wsid
