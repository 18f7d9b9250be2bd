WITH winners AS (
    SELECT * EXCLUDE (update_id, staged_at), update_id AS last_update_id
    FROM product_updates WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY staged_at DESC, update_id DESC) = 1
)
SELECT * FROM products ANTI JOIN winners USING (product_id)
UNION ALL BY NAME
SELECT winners.*, units_in_stock FROM winners LEFT JOIN products USING (product_id)
