WITH attempts AS (
    SELECT product_id, product_name, unit_price AS old_price,
           round(unit_price * if(units_in_stock < 10, 1.10, 0.95), 2) AS wanted
    FROM products WHERE discontinued = 0
),
checked AS (SELECT *, (max(abs(wanted)) OVER () >= 1e8) IS NOT TRUE AS fits FROM attempts)
SELECT product_id, product_name, old_price,
       CAST(if(fits, wanted, old_price) AS DECIMAL(10, 2)) AS new_price,
       if(fits, format('Updated {} price from {} to {} ', coalesce(product_name, '<NULL>'),
                       coalesce(CAST(old_price AS VARCHAR), '<NULL>'),
                       coalesce(CAST(new_price AS VARCHAR), '<NULL>')), NULL) AS notice
FROM checked
