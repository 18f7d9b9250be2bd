WITH counts (table_name, column_name, total_rows, filled) AS (
    SELECT 'trade_customers', 'company_name', count(*), count(company_name) FROM trade_customers
    UNION ALL
    SELECT 'trade_customers', 'contact_name', count(*), count(contact_name) FROM trade_customers
    UNION ALL
    SELECT 'products', 'product_name', count(*), count(product_name) FROM products
    UNION ALL
    SELECT 'products', 'quantity_per_unit', count(*), count(quantity_per_unit) FROM products
    UNION ALL
    SELECT 'products', 'unit_price', count(*), count(unit_price) FROM products
    UNION ALL
    SELECT 'trade_orders', 'order_date', count(*), count(order_date) FROM trade_orders
    UNION ALL
    SELECT 'trade_orders', 'required_date', count(*), count(required_date) FROM trade_orders
    UNION ALL
    SELECT 'trade_orders', 'shipped_date', count(*), count(shipped_date) FROM trade_orders
)
SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows,
       total_rows = filled AS satisfied
FROM counts
