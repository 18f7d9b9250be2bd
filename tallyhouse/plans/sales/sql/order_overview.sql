SELECT order_id, product_name, name AS shipper_name, contact_name,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS employee_name, quantity
FROM trade_orders
LEFT JOIN order_details USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN trade_customers USING (customer_id)
LEFT JOIN employees USING (employee_id)
LEFT JOIN lookups ON kind = 'shipper' AND lookup_id = ship_via
