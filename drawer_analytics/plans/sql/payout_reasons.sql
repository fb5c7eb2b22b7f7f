-- Cash paid out per store and reason, reasons compared without case or surrounding blanks.
SELECT store, lower(trim(reason)) AS reason, count(DISTINCT voucher_no) AS vouchers,
       count(*) AS lines, CAST(coalesce(sum(line_amt), 0) AS DECIMAL(19,4)) AS paid_out,
       min(pay_date) AS first_day, max(pay_date) AS last_day
FROM pay_out
GROUP BY store, lower(trim(reason))
