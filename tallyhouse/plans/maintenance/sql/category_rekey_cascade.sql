WITH keyed (table_name, row_id, name, old_key) AS (
    SELECT 'categories', lookup_id, name, lookup_id FROM lookups WHERE kind = 'category'
    UNION ALL
    SELECT 'products', product_id, product_name, category_id FROM products
),
moved AS (
    SELECT lookup_id FROM lookups
    WHERE kind = 'category' AND lookup_id = 1 AND 1001 NOT IN (SELECT lookup_id FROM lookups)
)
SELECT table_name, row_id, name, if(lookup_id IS NULL, old_key, 1001) AS category_id,
       lookup_id IS NOT NULL AS changed
FROM keyed LEFT JOIN moved ON lookup_id = old_key
