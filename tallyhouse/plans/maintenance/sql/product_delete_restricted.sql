SELECT product_id, count(order_id) AS referring_lines,
       CASE WHEN discontinued IS DISTINCT FROM 1 THEN 'kept'
            WHEN referring_lines = 0 THEN 'deleted'
            ELSE 'blocked' END AS outcome
FROM products LEFT JOIN order_details USING (product_id)
GROUP BY product_id, discontinued
