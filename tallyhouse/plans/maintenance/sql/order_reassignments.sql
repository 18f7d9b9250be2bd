WITH changes AS (
    SELECT DISTINCT order_id, customer_id, employee_id, ship_via
    FROM order_feed WHERE order_id IS NOT NULL
), judged AS (
    SELECT n.order_id, o.customer_id AS old_customer_id, n.customer_id,
           CASE WHEN count(*) OVER (PARTITION BY n.order_id) > 1 THEN 'conflicting_key'
                WHEN n.customer_id IS NOT NULL AND c.customer_id IS NULL THEN 'unknown:customer_id'
                WHEN n.employee_id IS NOT NULL AND e.employee_id IS NULL THEN 'unknown:employee_id'
                WHEN n.ship_via IS NOT NULL AND s.lookup_id IS NULL THEN 'unknown:ship_via'
                WHEN o.order_id IS NULL THEN 'unknown_key'
                ELSE 'updated' END AS outcome
    FROM changes n
    LEFT JOIN trade_orders o ON o.order_id = n.order_id
    LEFT JOIN trade_customers c ON c.customer_id = n.customer_id
    LEFT JOIN employees e ON e.employee_id = n.employee_id
    LEFT JOIN lookups s ON s.lookup_id = n.ship_via AND s.kind = 'shipper'
)
SELECT order_id, outcome,
       CASE WHEN outcome = 'updated' THEN old_customer_id END AS old_customer_id,
       CASE WHEN outcome = 'updated' THEN customer_id END AS customer_id
FROM judged
