WITH dated AS (
    SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS order_year, shipped_date,
           freight
    FROM trade_orders
)
SELECT 'dated_2013' AS selection, * FROM dated WHERE order_year = 2013
UNION ALL
SELECT 'shipped_or_costly_2014', * FROM dated
WHERE order_year = 2014 AND (shipped_date IS NOT NULL OR freight > 50)
