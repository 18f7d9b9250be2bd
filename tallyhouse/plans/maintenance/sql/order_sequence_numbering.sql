WITH placed AS (
    SELECT order_id, order_date,
           row_number() OVER (ORDER BY order_date NULLS LAST, order_id) - 1 AS earlier,
           count(d.order_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM trade_orders LEFT JOIN order_details d USING (order_id)
    GROUP BY order_id, order_date
)
SELECT sequence_step, order_id AS old_order_id, 10248 + earlier * sequence_step AS new_order_id,
       order_date, line_count, total_quantity
FROM placed, (VALUES (1), (10)) steps(sequence_step)
