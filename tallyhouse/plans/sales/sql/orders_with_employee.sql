SELECT order_id, first_name || ' ' || last_name AS employee_fullname
FROM trade_orders JOIN employees USING (employee_id)
