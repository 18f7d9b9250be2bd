SELECT order_id, quantity, order_date, product_name, company_name AS customer
FROM order_details
JOIN trade_orders USING (order_id)
JOIN products USING (product_id)
JOIN trade_customers USING (customer_id)
