FROM trade_orders WHERE customer_id = (
    SELECT customer_id FROM trade_orders WHERE customer_id IS NOT NULL
    GROUP BY ALL ORDER BY count(*), customer_id LIMIT 1)
