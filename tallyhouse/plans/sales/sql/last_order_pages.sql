WITH placed AS (SELECT row_number() OVER (ORDER BY order_id) - 1 AS earlier, * FROM trade_orders)
SELECT (earlier // 10 + 1)::INT AS page_no, (earlier % 10 + 1)::INT AS page_position,
       * EXCLUDE (earlier)
FROM placed QUALIFY page_no > max(page_no) OVER () - 2
