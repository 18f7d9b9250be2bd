SELECT order_id, product_id, unit_price, quantity
FROM order_details
QUALIFY sum(quantity) OVER (PARTITION BY order_id, product_id) <= 0
