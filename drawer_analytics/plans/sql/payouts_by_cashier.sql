-- Cash paid out per drawer and cashier, from line amounts.
SELECT store, pay_date AS dt, wsid AS ws, cashier AS emp,
       CAST(sum(line_amt) AS DECIMAL(19,4)) AS payout
FROM pay_out
GROUP BY store, pay_date, wsid, cashier
