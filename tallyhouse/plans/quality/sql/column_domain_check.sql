WITH texts (table_name, row_id, column_name, content, max_length) AS (
    SELECT 'trade_customers', customer_id,
           unnest(['company_name', 'contact_name', 'city', 'country']),
           unnest([company_name, contact_name, city, country]), 50
    FROM trade_customers
    UNION ALL
    SELECT 'employees', CAST(employee_id AS VARCHAR), unnest(['title', 'city', 'country']),
           unnest([title, city, country]), unnest([50, 30, 20])
    FROM employees
    UNION ALL
    SELECT 'product_updates', CAST(update_id AS VARCHAR),
           unnest(['product_name', 'quantity_per_unit']),
           unnest([product_name, quantity_per_unit]), unnest([50, 20])
    FROM product_updates
)
SELECT table_name, column_name, row_id, 'too_long' AS problem, content AS bad_value
FROM texts WHERE length(content) > max_length
UNION
SELECT 'order_feed', 'freight', CAST(feed_id AS VARCHAR), 'too_large', freight
FROM order_feed
WHERE regexp_full_match(freight, ' *-?0*([1-9][0-9]{8,}(\.[0-9]+)?|9{8}\.99[5-9][0-9]*) *')
