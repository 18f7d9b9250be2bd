WITH newest AS (
    SELECT DISTINCT * FROM product_updates WHERE product_id IS NOT NULL
    QUALIFY staged_at = max(staged_at) OVER (PARTITION BY product_id)
),
chosen AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY product_id) = 1)
SELECT *, 'kept' AS action FROM products
WHERE product_id NOT IN (SELECT product_id FROM chosen WHERE discontinued IN (0, 1))
UNION ALL BY NAME
SELECT products.* REPLACE (chosen.unit_price AS unit_price, 0 AS discontinued), 'updated' AS action
FROM products JOIN chosen USING (product_id) WHERE chosen.discontinued = 0
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, staged_at), 'inserted' AS action
FROM chosen ANTI JOIN products USING (product_id) WHERE discontinued = 0
