WITH codes AS (FROM lookups WHERE kind = 'shipper' OR (kind = 'category' AND name = 'Beverages')),
goods AS (FROM products WHERE category_id IN (SELECT lookup_id FROM codes WHERE kind = 'category')),
customers AS (FROM trade_customers WHERE country = 'France'),
unshipped AS (FROM trade_orders WHERE shipped_date IS NULL)
SELECT 'lookups' AS deleted_from, 'lookups' AS table_name, NULL::VARCHAR AS via,
       'deleted' AS outcome, count(*) AS row_count
FROM codes
UNION ALL
SELECT 'lookups', 'products', 'category_id', 'deleted', count(*) FROM goods
UNION ALL
SELECT 'lookups', 'order_details', 'product_id', 'deleted', count(*)
FROM order_details SEMI JOIN goods USING (product_id)
UNION ALL
SELECT 'lookups', 'trade_orders', 'ship_via', 'blocked', count(*)
FROM trade_orders WHERE ship_via IN (SELECT lookup_id FROM codes WHERE kind = 'shipper')
UNION ALL
SELECT 'trade_customers', 'trade_customers', NULL, 'deleted', count(*) FROM customers
UNION ALL
SELECT 'trade_customers', 'trade_orders', 'customer_id', 'updated', count(*)
FROM trade_orders SEMI JOIN customers USING (customer_id)
UNION ALL
SELECT 'trade_orders', 'trade_orders', NULL, 'deleted', count(*) FROM unshipped
UNION ALL
SELECT 'trade_orders', 'order_details', 'order_id', 'blocked', count(*)
FROM order_details SEMI JOIN unshipped USING (order_id)
