SELECT product_id,
       CAST(CAST(unit_price AS DECIMAL(20, 2)) * units_in_stock AS DECIMAL(20, 2)) AS stock_value
FROM (SELECT DISTINCT product_id FROM product_updates WHERE product_id IS NOT NULL)
LEFT JOIN products USING (product_id)
