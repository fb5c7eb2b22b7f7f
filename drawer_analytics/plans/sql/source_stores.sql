-- Tender lines of every store that has settings.
SELECT * FROM inv_pay WHERE store IN (SELECT store FROM system_parm)
