SELECT 'order_id' AS lookup_by, CAST(wanted AS VARCHAR) AS requested_key,
       order_id IS NOT NULL AS found, trade_orders.*
FROM (SELECT DISTINCT order_id AS wanted FROM order_feed WHERE order_id IS NOT NULL)
LEFT JOIN trade_orders ON order_id = wanted
UNION ALL
SELECT 'customer_id', wanted, order_id IS NOT NULL, trade_orders.*
FROM (SELECT DISTINCT customer_id AS wanted FROM order_feed WHERE customer_id IS NOT NULL)
LEFT JOIN trade_orders ON customer_id = wanted
