-- Each employee's actions beside the store's actions shared out by invoices.
WITH i AS (SELECT DISTINCT * FROM invoice), a AS (SELECT DISTINCT * FROM action_log),
kinds(code, action) AS (VALUES ('1', 'Delete'), ('2', 'Refund'), ('3', 'Void'), ('9', 'Discount')),
staff AS (SELECT store, emp_num AS emp FROM i UNION SELECT store, operator_id FROM a),
counted AS (SELECT s.store, s.emp, k.action,
  (SELECT count(*) FROM i WHERE i.store = s.store AND i.emp_num IS NOT DISTINCT FROM s.emp) AS num_txn,
  (SELECT count(*) FROM a WHERE a.store = s.store AND a.operator_id IS NOT DISTINCT FROM s.emp
     AND a.action = k.code) AS action_count,
  (SELECT sum(affected_amt) FROM a WHERE a.store = s.store
     AND a.operator_id IS NOT DISTINCT FROM s.emp AND a.action = k.code) AS amount,
  (SELECT count(*) FROM a WHERE a.store = s.store AND a.action = k.code) AS of_store,
  (SELECT count(*) FROM i WHERE i.store = s.store) AS invoices
  FROM staff s CROSS JOIN kinds k)
SELECT store, emp, action, num_txn, action_count, coalesce(amount, 0)::DECIMAL(19,4) AS action_amount,
  (num_txn * of_store)::DOUBLE / nullif(invoices, 0) AS expected
FROM counted
