SELECT product_id, product_name, unit_price
FROM products
WHERE category_id IN (
    SELECT min(lookup_id) FROM lookups
    WHERE kind = 'category' AND name = 'Beverages'
    HAVING count(*) = 1
)
