-- Every scalar reconciliation measure per drawer, standard profile.
-- shared: drawer_totals
SELECT store, dt, ws, num_txn,
       strftime(timezone('UTC', first_time), '%H:%M:%S') AS start_time, first_emp,
       CAST(cash AS DECIMAL(19,4)) AS cash_amount, CAST(debit AS DECIMAL(19,4)) AS debit_amount, CAST(credit AS DECIMAL(19,4)) AS credit_amount,
       CAST(0 AS DECIMAL(19,4)) AS charge_amount, CAST(total AS DECIMAL(19,4)) AS total_payment,
       CAST(-line_amt AS DECIMAL(19,4)) AS payout, CAST(coupon AS DECIMAL(19,4)) AS coupon, CAST(total - coupon AS DECIMAL(19,4)) AS retail_sales,
       CAST(-discount AS DECIMAL(19,4)) AS rounding, CAST(tax1 AS DECIMAL(19,4)) AS tax1, CAST(tax2 AS DECIMAL(19,4)) AS tax2,
       CAST(total - coupon - discount - tax1 - tax2 AS DECIMAL(19,4)) AS net_sales,
       CASE WHEN num_txn = 0 THEN NULL ELSE CAST(CAST(sign(CAST(round((total - coupon) * 100) AS HUGEINT)) * ((abs(CAST(round((total - coupon) * 100) AS HUGEINT)) * 2 + num_txn) // (2 * num_txn)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(19,4)) END AS avg_txn_amt,
       CAST(cash - line_amt AS DECIMAL(19,4)) AS cash_in_drawer, CAST(cash - line_amt + debit + credit AS DECIMAL(19,4)) AS total_in_drawer,
       delete_count, CAST(delete_amount AS DECIMAL(19,4)) AS delete_amount, refund_count, CAST(refund_amount AS DECIMAL(19,4)) AS refund_amount,
       void_count, CAST(void_amount AS DECIMAL(19,4)) AS void_amount, discount_count, CAST(discount_amount AS DECIMAL(19,4)) AS discount_amount
FROM t
