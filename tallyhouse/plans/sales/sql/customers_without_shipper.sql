SELECT customer_id, order_id, contact_name, order_date
FROM trade_customers LEFT JOIN trade_orders USING (customer_id)
WHERE ship_via IS NULL
