SELECT CAST(preceding_orders // 10 + 1 AS INTEGER) AS page_no,
       CAST(preceding_orders % 10 + 1 AS INTEGER) AS page_position,
       * EXCLUDE (preceding_orders)
FROM (SELECT *, row_number() OVER (ORDER BY order_id) - 1 AS preceding_orders FROM trade_orders)
WHERE preceding_orders < 20
