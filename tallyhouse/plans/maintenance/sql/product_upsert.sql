WITH newest AS (
    SELECT DISTINCT * FROM product_updates WHERE product_id IS NOT NULL
    QUALIFY staged_at = max(staged_at) OVER (PARTITION BY product_id)
),
chosen AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY product_id) = 1)
SELECT *, 'kept' AS action FROM products ANTI JOIN chosen USING (product_id)
UNION ALL BY NAME
SELECT chosen.* EXCLUDE (update_id, staged_at), units_in_stock,
       if(products.product_id IS NULL, 'inserted', 'updated') AS action
FROM chosen LEFT JOIN products USING (product_id)
