WITH codes AS (
    SELECT lookup_id, kind,
           CASE WHEN name IS NULL THEN 'missing_value'
                WHEN kind = 'category' AND length(name) > 50 THEN 'too_long' END AS reason
    FROM lookups
),
staff AS (
    SELECT employee_id,
           CASE WHEN length(title) > 50 OR length(city) > 30 OR length(country) > 20
                THEN 'too_long' END AS reason
    FROM employees
),
buyers AS (
    SELECT customer_id,
           CASE WHEN company_name IS NULL OR contact_name IS NULL THEN 'missing_value'
                WHEN length(customer_id) > 5 OR length(company_name) > 50
                  OR length(contact_name) > 50 OR length(city) > 50 OR length(country) > 50
                THEN 'too_long' END AS reason
    FROM trade_customers
),
goods AS (
    SELECT product_id,
           CASE WHEN product_name IS NULL OR quantity_per_unit IS NULL OR unit_price IS NULL
                THEN 'missing_value'
                WHEN category_id IS NOT NULL AND lookup_id IS NULL THEN 'unknown_parent'
                WHEN codes.reason IS NOT NULL THEN 'rejected_parent' END AS reason
    FROM products LEFT JOIN codes ON kind = 'category' AND lookup_id = category_id
),
headers AS (
    SELECT order_id,
           CASE WHEN order_date IS NULL OR required_date IS NULL OR shipped_date IS NULL
                THEN 'missing_value'
                WHEN o.customer_id IS DISTINCT FROM buyers.customer_id
                  OR o.employee_id IS DISTINCT FROM staff.employee_id
                  OR ship_via IS DISTINCT FROM lookup_id THEN 'unknown_parent'
                WHEN coalesce(buyers.reason, staff.reason, codes.reason) IS NOT NULL
                THEN 'rejected_parent' END AS reason
    FROM trade_orders o
    LEFT JOIN buyers ON buyers.customer_id = o.customer_id
    LEFT JOIN staff ON staff.employee_id = o.employee_id
    LEFT JOIN codes ON kind = 'shipper' AND lookup_id = ship_via
),
items AS (
    SELECT CASE WHEN headers.order_id IS NULL OR goods.product_id IS NULL THEN 'unknown_parent'
                WHEN coalesce(headers.reason, goods.reason) IS NOT NULL THEN 'rejected_parent'
                WHEN count(DISTINCT (unit_price, quantity, discount)) OVER same_key > 1
                THEN 'conflicting_key'
                WHEN row_number() OVER same_key > 1 THEN 'repeated_row' END AS reason
    FROM order_details d
    LEFT JOIN headers ON headers.order_id = d.order_id
    LEFT JOIN goods ON goods.product_id = d.product_id
    WINDOW same_key AS (PARTITION BY d.order_id, d.product_id)
),
judged (table_name, reason) AS (
    SELECT 'categories', reason FROM codes WHERE kind = 'category'
    UNION ALL SELECT 'shippers', reason FROM codes WHERE kind = 'shipper'
    UNION ALL SELECT 'employees', reason FROM staff
    UNION ALL SELECT 'trade_customers', reason FROM buyers
    UNION ALL SELECT 'products', reason FROM goods
    UNION ALL SELECT 'trade_orders', reason FROM headers
    UNION ALL SELECT 'order_details', reason FROM items
)
SELECT table_name, reason, count(*) AS rows_rejected FROM judged WHERE reason NOT NULL GROUP BY ALL
