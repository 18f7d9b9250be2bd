SELECT DISTINCT unit_price FROM products
