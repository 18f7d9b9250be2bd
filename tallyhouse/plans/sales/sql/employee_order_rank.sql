SELECT *, rank() OVER (ORDER BY total_orders) AS order_rank
FROM (
    SELECT employees.employee_id,
           coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS employee_name,
           count(*) AS total_orders
    FROM trade_orders LEFT JOIN employees USING (employee_id)
    GROUP BY ALL
)
