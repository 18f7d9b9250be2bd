SELECT product_id, product_name, units_in_stock,
       CASE WHEN units_in_stock = 0 THEN 'Out of Stock'
            WHEN units_in_stock < 20 THEN 'Low Stock' END AS stock_status
FROM products
