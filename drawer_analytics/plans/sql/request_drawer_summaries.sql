-- Summary measures of the drawer each waiting request names.
-- shared: drawer_totals
-- shared: summary_rows
, r AS (SELECT id, store, coalesce(try_strptime(dt, '%Y-%m-%d'), try_strptime(dt, '%Y/%m/%d'))::DATE AS day, ws
      FROM report_queue
      WHERE status = 'waiting'
        AND (regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') OR regexp_full_match(dt, '\d{4}/\d{2}/\d{2}')))
SELECT r.id AS request_id, r.store, r.day AS dt, r.ws, coalesce(s.num_txn, 0) AS num_txn, s.start_time, s.first_emp,
       coalesce(s.cash_amount, 0) AS cash_amount, coalesce(s.debit_amount, 0) AS debit_amount,
       coalesce(s.credit_amount, 0) AS credit_amount, coalesce(s.charge_amount, 0) AS charge_amount,
       coalesce(s.total_payment, 0) AS total_payment, coalesce(s.payout, 0) AS payout,
       coalesce(s.coupon, 0) AS coupon, coalesce(s.retail_sales, 0) AS retail_sales,
       coalesce(s.rounding, 0) AS rounding, coalesce(s.tax1, 0) AS tax1, coalesce(s.tax2, 0) AS tax2,
       coalesce(s.net_sales, 0) AS net_sales, s.avg_txn_amt, coalesce(s.cash_in_drawer, 0) AS cash_in_drawer,
       coalesce(s.total_in_drawer, 0) AS total_in_drawer, coalesce(s.delete_count, 0) AS delete_count,
       coalesce(s.delete_amount, 0) AS delete_amount, coalesce(s.refund_count, 0) AS refund_count,
       coalesce(s.refund_amount, 0) AS refund_amount, coalesce(s.void_count, 0) AS void_count,
       coalesce(s.void_amount, 0) AS void_amount, coalesce(s.discount_count, 0) AS discount_count,
       coalesce(s.discount_amount, 0) AS discount_amount
FROM r LEFT JOIN s ON s.store = r.store AND s.dt = r.day AND s.ws = r.ws
WHERE r.day IS NOT NULL
