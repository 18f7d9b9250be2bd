SELECT order_id, customer_id, order_date, freight,
       lag(freight) OVER in_sequence AS previous_freight,
       freight - previous_freight AS freight_difference,
       lead(freight) OVER in_sequence AS next_freight
FROM trade_orders
WINDOW in_sequence AS (ORDER BY order_id)
