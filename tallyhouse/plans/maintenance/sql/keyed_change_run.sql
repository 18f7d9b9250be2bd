WITH raises AS (
    SELECT if(product_id = 2, 1, 4) AS statement_no, product_id, unit_price,
           try_cast(round(unit_price * 1.1, 2) AS DECIMAL(10,2)) AS new_price
    FROM products WHERE product_id IN (2, 3)
), customer AS (
    SELECT customer_id FROM trade_orders SEMI JOIN trade_customers USING (customer_id)
    ORDER BY order_id LIMIT 1
), product AS (
    FROM products WHERE product_id = 100
)
SELECT statement_no, 'products' AS table_name, 'updated' AS action, product_id,
       NULL::VARCHAR AS customer_id, NULL::BIGINT AS order_id, unit_price AS old_price, new_price
FROM raises WHERE unit_price IS NULL OR new_price IS NOT NULL
UNION ALL SELECT 2, 'trade_customers', 'deleted', NULL, customer_id, NULL, NULL, NULL FROM customer
UNION ALL SELECT 2, 'trade_orders', 'updated', NULL, customer_id, order_id, NULL, NULL
          FROM trade_orders SEMI JOIN customer USING (customer_id)
UNION ALL SELECT 3, 'products', 'deleted', product_id, NULL, NULL, unit_price, NULL FROM product
UNION ALL SELECT 3, 'order_details', 'deleted', product_id, NULL, order_id, unit_price, NULL
          FROM order_details SEMI JOIN product USING (product_id)
