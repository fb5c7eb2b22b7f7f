-- Tender lines of business date 2026-11-14.
SELECT * FROM inv_pay WHERE pay_date = DATE '2026-11-14'
