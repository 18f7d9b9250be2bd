WITH sold_out AS (FROM products WHERE discontinued = 1 AND units_in_stock = 0)
SELECT 'products' AS table_name, product_id, NULL::BIGINT AS order_id, unit_price AS old_price
FROM sold_out
UNION ALL
SELECT 'order_details', product_id, order_id, unit_price
FROM order_details SEMI JOIN sold_out USING (product_id)
