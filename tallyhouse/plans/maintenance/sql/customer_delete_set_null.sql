SELECT order_id, if(country IS NULL, customer_id, NULL) AS customer_id, order_date, freight,
       ship_country, country IS NOT NULL AS detached
FROM trade_orders
LEFT JOIN (SELECT * FROM trade_customers WHERE country = 'France') USING (customer_id)
