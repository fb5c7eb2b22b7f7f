-- Label of each operator action by its code.
SELECT DISTINCT log_id, action AS action_code,
       CASE action WHEN '1' THEN 'Delete' WHEN '2' THEN 'Refund' WHEN '3' THEN 'Void'
                   WHEN '9' THEN 'Discount' END AS action
FROM action_log
