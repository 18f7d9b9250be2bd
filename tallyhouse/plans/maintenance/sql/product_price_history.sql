WITH prices AS (
    SELECT product_id, unit_price, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS update_id
    FROM products
    UNION ALL
    SELECT product_id, unit_price, staged_at, update_id
    FROM product_updates SEMI JOIN products USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id, staged_at ORDER BY update_id DESC) = 1
), starts AS (
    FROM prices
    QUALIFY valid_from IS NULL OR unit_price IS DISTINCT FROM
            lag(unit_price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, row_number() OVER in_time AS period_no, unit_price, valid_from,
       lead(valid_from) OVER in_time AS valid_to, update_id
FROM starts WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
