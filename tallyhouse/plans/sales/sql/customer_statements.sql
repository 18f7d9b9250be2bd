WITH totals AS (
    SELECT order_id, customer_id, order_date, count(product_id) AS line_count,
           CAST(coalesce(sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity
                             * (1 - coalesce(discount, 0))), 0) AS DECIMAL(38, 4)) AS goods_value,
           goods_value + coalesce(any_value(freight), 0) AS order_total
    FROM trade_orders LEFT JOIN order_details USING (order_id)
    GROUP BY order_id, customer_id, order_date
)
SELECT order_id, customer_id, company_name, order_date, row_number() OVER statement AS entry_no,
       line_count, goods_value, order_total, sum(order_total) OVER statement AS running_total
FROM totals JOIN trade_customers USING (customer_id)
WINDOW statement AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
