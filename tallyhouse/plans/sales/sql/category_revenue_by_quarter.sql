WITH totals AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(quarter(order_date) AS INTEGER) AS order_quarter,
           category_id, name AS category_name, count(*) AS line_count,
           CAST(sum(coalesce(CAST(order_details.unit_price AS DECIMAL(20, 2)) * quantity
                             * (1 - coalesce(discount, 0)), 0)) AS DECIMAL(38, 4)) AS revenue
    FROM order_details
    JOIN trade_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN lookups ON kind = 'category' AND lookup_id = category_id
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CAST(rank() OVER (in_quarter ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER in_quarter AS DOUBLE), 0)
           AS revenue_share
FROM totals
WINDOW in_quarter AS (PARTITION BY order_year, order_quarter)
