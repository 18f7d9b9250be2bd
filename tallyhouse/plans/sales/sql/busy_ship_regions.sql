SELECT ship_region, count(*) AS order_count, min(freight) AS min_freight,
       max(freight) AS max_freight
FROM trade_orders
WHERE ship_region IS NOT NULL
GROUP BY ALL
HAVING order_count >= 5
