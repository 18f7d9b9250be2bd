WITH attempts AS (
    SELECT *, (discontinued = 0 AND units_in_stock < 10) IS TRUE AS touched,
           if(touched, round(unit_price * 1.1, 2), unit_price) AS wanted
    FROM products
),
checked AS (SELECT *, (max(abs(wanted)) OVER () >= 1e8) IS NOT TRUE AS fits FROM attempts)
SELECT product_id, product_name, CAST(if(fits, wanted, unit_price) AS DECIMAL(10, 2)) AS unit_price,
       units_in_stock, discontinued, touched AND fits AS updated
FROM checked
