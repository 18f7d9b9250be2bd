WITH categories AS (SELECT * FROM lookups WHERE kind = 'category'),
moved AS (
    SELECT lookup_id FROM categories
    WHERE lookup_id = 1 AND 1001 NOT IN (SELECT lookup_id FROM lookups)
),
retired AS (SELECT lookup_id FROM categories WHERE lookup_id = 3),
categories_left AS (
    SELECT if(lookup_id IN (FROM moved), 1001, lookup_id) FROM categories WHERE lookup_id <> 3
),
retired_products AS (SELECT product_id FROM products WHERE category_id IN (FROM retired)),
products_left AS (SELECT product_id FROM products EXCEPT FROM retired_products),
lines_left AS (SELECT * FROM order_details WHERE product_id NOT IN (FROM retired_products)),
closed AS (SELECT customer_id FROM trade_customers WHERE country = 'France'),
newest AS (
    SELECT DISTINCT * FROM product_updates WHERE product_id IS NOT NULL
    QUALIFY staged_at = max(staged_at) OVER (PARTITION BY product_id)
),
merged AS (
    SELECT product_id,
           CASE WHEN product_id IN (FROM products_left)
                    THEN CASE discontinued WHEN 1 THEN -1 WHEN 0 THEN 0 END
                WHEN discontinued = 0
                     AND (category_id IS NULL OR category_id IN (FROM categories_left)) THEN 1
           END AS growth
    FROM newest QUALIFY count(*) OVER (PARTITION BY product_id) = 1
),
dropped AS (SELECT product_id FROM merged WHERE growth = -1)
SELECT 1 AS step, 'lookups' AS table_name,
       count(*) FILTER (kind = 'category' AND name = 'Beverages') AS rows_changed,
       count(*) AS rows_after
FROM lookups
UNION ALL
SELECT 2, 'lookups', count(*) FILTER (lookup_id IN (FROM moved)), count(*) FROM lookups
UNION ALL
SELECT 2, 'products', count(*) FILTER (category_id IN (FROM moved)), count(*) FROM products
UNION ALL
SELECT 3, 'lookups', count(*), (SELECT count(*) FROM lookups) - count(*) FROM retired
UNION ALL
SELECT 3, 'products', count(*), (SELECT count(*) FROM products_left) FROM retired_products
UNION ALL
SELECT 3, 'order_details', (SELECT count(*) FROM order_details) - count(*), count(*) FROM lines_left
UNION ALL
SELECT 4, 'trade_customers', count(*), (SELECT count(*) FROM trade_customers) - count(*) FROM closed
UNION ALL
SELECT 4, 'trade_orders', count(*) FILTER (customer_id IN (FROM closed)), count(*) FROM trade_orders
UNION ALL
SELECT 5, 'products', count(growth),
       (SELECT count(*) FROM products_left) + CAST(coalesce(sum(growth), 0) AS BIGINT)
FROM merged
UNION ALL
SELECT 5, 'order_details', count(*) FILTER (product_id IN (FROM dropped)),
       count(*) FILTER (product_id NOT IN (FROM dropped))
FROM lines_left
