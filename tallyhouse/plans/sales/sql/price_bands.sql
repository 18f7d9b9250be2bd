WITH bands AS (
    SELECT CASE WHEN unit_price < 20 THEN 'Low Price'
                WHEN unit_price < 50 THEN 'Medium Price'
                ELSE 'HIGH price' END AS price_category,
           count(category_id) AS product_count,
           CAST(sum(unit_price) * 100 AS HUGEINT) AS cents,
           nullif(count(unit_price), 0) AS priced
    FROM products
    GROUP BY ALL
)
SELECT price_category, product_count,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) AS BIGINT) * 0.01
            AS DECIMAL(10, 2)) AS avg_price
FROM bands
