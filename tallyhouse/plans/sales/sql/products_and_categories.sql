SELECT product_id, category_id, product_name, name AS category_name
FROM products
FULL JOIN (SELECT * FROM lookups WHERE kind = 'category') ON category_id = lookup_id
