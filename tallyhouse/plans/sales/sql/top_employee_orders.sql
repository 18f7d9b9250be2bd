WITH workloads AS (SELECT employee_id, count(*) AS handled FROM trade_orders GROUP BY ALL)
SELECT order_id, order_date, freight, employee_id
FROM trade_orders
JOIN (FROM workloads ORDER BY handled DESC, employee_id NULLS LAST LIMIT 1) USING (employee_id)
