WITH orphans (table_name, column_name, missing_key) AS (
    SELECT 'products', 'category_id', CAST(category_id AS VARCHAR)
    FROM products ANTI JOIN lookups ON kind = 'category' AND lookup_id = category_id
    UNION ALL
    SELECT 'trade_orders', 'ship_via', CAST(ship_via AS VARCHAR)
    FROM trade_orders ANTI JOIN lookups ON kind = 'shipper' AND lookup_id = ship_via
    UNION ALL
    SELECT 'trade_orders', 'customer_id', customer_id
    FROM trade_orders ANTI JOIN trade_customers USING (customer_id)
    UNION ALL
    SELECT 'trade_orders', 'employee_id', CAST(employee_id AS VARCHAR)
    FROM trade_orders ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'order_details', 'order_id', CAST(order_id AS VARCHAR)
    FROM order_details ANTI JOIN trade_orders USING (order_id)
    UNION ALL
    SELECT 'order_details', 'product_id', CAST(product_id AS VARCHAR)
    FROM order_details ANTI JOIN products USING (product_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
