WITH latest AS (
    FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY staged_at DESC, update_id DESC) = 1
), judged AS (
    SELECT l.product_id, p.unit_price AS old_unit_price, l.unit_price,
           CASE WHEN l.product_id IS NULL THEN 'missing:product_id'
                WHEN l.product_name IS NULL THEN 'missing:product_name'
                WHEN l.unit_price IS NULL THEN 'missing:unit_price'
                WHEN l.category_id IS NOT NULL AND c.lookup_id IS NULL THEN 'unknown:category_id'
                WHEN p.product_id IS NULL THEN 'unknown_key'
                ELSE 'updated' END AS outcome
    FROM latest l
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN lookups c ON c.lookup_id = l.category_id AND c.kind = 'category'
)
SELECT product_id, outcome,
       CASE WHEN outcome = 'updated' THEN old_unit_price END AS old_unit_price,
       CASE WHEN outcome = 'updated' THEN unit_price END AS unit_price
FROM judged
