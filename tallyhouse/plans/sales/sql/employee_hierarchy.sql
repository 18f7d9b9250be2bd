WITH RECURSIVE depths (id, level) AS (
    SELECT employee_id, 0 FROM employees WHERE reports_to IS NULL
    UNION ALL
    SELECT employee_id, level + 1 FROM depths JOIN employees ON reports_to = id
)
SELECT employee_id, first_name || ' ' || last_name AS employee_name, reports_to, level
FROM depths JOIN employees ON employee_id = id
