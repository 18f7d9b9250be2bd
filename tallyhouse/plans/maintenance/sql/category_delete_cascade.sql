WITH retired AS (
    SELECT lookup_id AS category_id FROM lookups WHERE kind = 'category' AND lookup_id = 3
),
its_products AS (SELECT category_id, product_id FROM products JOIN retired USING (category_id))
SELECT 'categories' AS table_name, * FROM retired
UNION ALL BY NAME
SELECT 'products' AS table_name, * FROM its_products
UNION ALL BY NAME
SELECT 'order_details' AS table_name, category_id, product_id, order_id, quantity
FROM order_details JOIN its_products USING (product_id)
