-- Tender amounts as text: two decimals, thousands commas, never -0.00.
WITH r AS (SELECT DISTINCT pay_id, round(pay_amt, 2) AS a FROM inv_pay)
SELECT pay_id,
       CASE WHEN a IS NULL THEN NULL
            ELSE (CASE WHEN a < 0 THEN '-' ELSE '' END)
                 || format('{:,d}', CAST(trunc(abs(a)) AS BIGINT))
                 || '.' || lpad(CAST(CAST(round((abs(a) - trunc(abs(a))) * 100) AS BIGINT) AS VARCHAR), 2, '0')
       END AS pay_amt_text
FROM r
