WITH categorized AS (
    SELECT * FROM products
    WHERE category_id IN (SELECT lookup_id FROM lookups WHERE kind = 'category')
)
SELECT DISTINCT 'same_product' AS rule, category_id
FROM categorized WHERE units_in_stock > 0 AND discontinued = 1
UNION ALL
SELECT 'any_products', category_id
FROM (SELECT category_id FROM categorized WHERE units_in_stock > 0
      INTERSECT
      SELECT category_id FROM categorized WHERE discontinued = 1)
