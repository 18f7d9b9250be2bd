WITH good_categories AS (
    SELECT lookup_id FROM lookups WHERE kind = 'category' AND length(name) <= 50
),
good_shippers AS (SELECT lookup_id FROM lookups WHERE kind = 'shipper' AND name IS NOT NULL),
good_employees AS (
    SELECT employee_id FROM employees
    WHERE (length(title) > 50 OR length(city) > 30 OR length(country) > 20) IS NOT TRUE
),
good_customers AS (
    SELECT customer_id FROM trade_customers
    WHERE length(customer_id) <= 5 AND length(company_name) <= 50 AND length(contact_name) <= 50
      AND (length(city) > 50 OR length(country) > 50) IS NOT TRUE
),
good_products AS (
    SELECT product_id FROM products
    WHERE product_name IS NOT NULL AND quantity_per_unit IS NOT NULL AND unit_price IS NOT NULL
      AND (category_id IS NULL OR category_id IN (FROM good_categories))
),
good_orders AS (
    SELECT order_id FROM trade_orders
    WHERE order_date IS NOT NULL AND required_date IS NOT NULL AND shipped_date IS NOT NULL
      AND (customer_id IS NULL OR customer_id IN (FROM good_customers))
      AND (employee_id IS NULL OR employee_id IN (FROM good_employees))
      AND (ship_via IS NULL OR ship_via IN (FROM good_shippers))
),
good_lines AS (
    SELECT order_id, product_id FROM (SELECT DISTINCT * FROM order_details)
    WHERE order_id IN (FROM good_orders) AND product_id IN (FROM good_products)
    GROUP BY ALL HAVING count(*) = 1
),
counts (table_name, rows_read, rows_loaded) AS (
    SELECT 'categories', count(*), (SELECT count(*) FROM good_categories)
    FROM lookups WHERE kind = 'category'
    UNION ALL
    SELECT 'shippers', count(*), (SELECT count(*) FROM good_shippers)
    FROM lookups WHERE kind = 'shipper'
    UNION ALL
    SELECT 'employees', count(*), (SELECT count(*) FROM good_employees) FROM employees
    UNION ALL
    SELECT 'trade_customers', count(*), (SELECT count(*) FROM good_customers) FROM trade_customers
    UNION ALL
    SELECT 'products', count(*), (SELECT count(*) FROM good_products) FROM products
    UNION ALL
    SELECT 'trade_orders', count(*), (SELECT count(*) FROM good_orders) FROM trade_orders
    UNION ALL
    SELECT 'order_details', count(*), (SELECT count(*) FROM good_lines) FROM order_details
)
SELECT *, rows_read - rows_loaded AS rows_rejected FROM counts
