SELECT 'no_full_price_line' AS rule, order_id FROM trade_orders
WHERE order_id NOT IN (SELECT order_id FROM order_details WHERE discount = 0)
UNION ALL
SELECT 'no_discounted_line', order_id FROM trade_orders
WHERE order_id NOT IN (SELECT order_id FROM order_details WHERE discount > 0)
