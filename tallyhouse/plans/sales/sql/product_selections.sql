WITH listed AS (
    SELECT product_id, product_name, unit_price AS price_in_usd, discontinued, category_id
    FROM products
)
SELECT 'over_15' AS selection, * FROM listed WHERE price_in_usd > 15
UNION ALL
SELECT 'active_over_30', * FROM listed WHERE discontinued = 0 AND price_in_usd > 30
UNION ALL
SELECT 'other_categories', * FROM listed WHERE category_id NOT IN (1, 2, 3)
