WITH backlog AS (
    SELECT *,
           row_number() OVER (ORDER BY staged_at, update_id) AS turn,
           max(discontinued) OVER (PARTITION BY product_id ORDER BY staged_at DESC, update_id DESC)
               AS undone
    FROM product_updates WHERE product_id IS NOT NULL AND discontinued IN (0, 1)
),
lasting AS (
    SELECT product_id,
           first(product_name ORDER BY turn) AS product_name,
           first(quantity_per_unit ORDER BY turn) AS quantity_per_unit,
           first(category_id ORDER BY turn) AS category_id,
           last(unit_price ORDER BY turn) AS unit_price,
           0 AS discontinued
    FROM backlog WHERE undone = 0 GROUP BY product_id
),
originals AS (
    SELECT *, 'original' AS origin FROM products
    WHERE product_id NOT IN (SELECT product_id FROM backlog WHERE discontinued = 1)
)
SELECT * FROM originals ANTI JOIN lasting USING (product_id)
UNION ALL BY NAME
SELECT originals.* REPLACE (lasting.unit_price AS unit_price, 0 AS discontinued)
FROM originals JOIN lasting USING (product_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS origin FROM lasting ANTI JOIN originals USING (product_id)
