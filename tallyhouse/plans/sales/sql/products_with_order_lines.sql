SELECT order_id, product_id, quantity, product_name
FROM products LEFT JOIN order_details USING (product_id)
