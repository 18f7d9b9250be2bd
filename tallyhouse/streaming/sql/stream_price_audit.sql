SELECT update_id, product_id, products.product_name,
       if(row_number() OVER in_turn = 1, products.unit_price, lag(staged.unit_price) OVER in_turn)
           AS old_price,
       staged.unit_price AS new_price, staged_at AS change_date
FROM (SELECT DISTINCT * FROM product_updates) staged JOIN products USING (product_id)
WINDOW in_turn AS (PARTITION BY product_id ORDER BY staged_at, update_id)
