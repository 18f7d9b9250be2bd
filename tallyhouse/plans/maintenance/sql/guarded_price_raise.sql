WITH attempts AS (
    SELECT unnest([50, 10000]) AS price_cap, product_id, unit_price AS old_price,
           round(unit_price * 1.1, 2) AS raised
    FROM products WHERE category_id = 1
),
checked AS (
    SELECT *, (max(raised) OVER (PARTITION BY price_cap) > price_cap) IS NOT TRUE AS "committed"
    FROM attempts
)
SELECT price_cap, product_id, old_price,
       CAST(if("committed", raised, old_price) AS DECIMAL(10, 2)) AS final_price, "committed"
FROM checked
