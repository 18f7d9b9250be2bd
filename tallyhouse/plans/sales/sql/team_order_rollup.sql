WITH RECURSIVE chains (member, leaders) AS (
    SELECT employee_id, [employee_id] FROM employees WHERE reports_to IS NULL
    UNION ALL
    SELECT employee_id, list_append(leaders, employee_id)
    FROM chains JOIN employees ON reports_to = member
)
SELECT leader AS employee_id,
       count(DISTINCT member) AS team_size,
       count(order_id) FILTER (member = leader) AS own_orders,
       count(order_id) AS team_orders,
       CAST(coalesce(sum(freight), 0) AS DECIMAL(30, 2)) AS team_freight
FROM (SELECT member, unnest(leaders) AS leader FROM chains)
LEFT JOIN trade_orders ON trade_orders.employee_id = member
GROUP BY leader
