SELECT product_id, category.id AS category_id, product_name, category.name AS category_name
FROM (
    SELECT product_id, product_name,
           unnest((SELECT list({'id': lookup_id, 'name': name})
                   FROM lookups WHERE kind = 'category')) AS category
    FROM products
)
