SELECT lookup_id AS category_id, name AS category_name,
       CAST(sum(CAST(unit_price AS DECIMAL(20, 2)) * units_in_stock) AS DECIMAL(30, 2))
           AS stock_value
FROM lookups LEFT JOIN products ON products.category_id = lookup_id
WHERE kind = 'category'
GROUP BY lookup_id, name
