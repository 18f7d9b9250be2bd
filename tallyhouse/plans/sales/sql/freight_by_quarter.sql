SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       count(*) AS order_count,
       CAST(sum(freight) AS DOUBLE) / count(*) AS avg_freight
FROM trade_orders
WHERE freight > 100
GROUP BY ALL
