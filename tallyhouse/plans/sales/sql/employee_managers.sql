WITH people AS (
    SELECT employee_id, first_name || ' ' || last_name AS full_name, reports_to FROM employees
)
SELECT report.employee_id, report.full_name AS employee_name,
       manager.employee_id AS manager_id, manager.full_name AS manager_name
FROM people report JOIN people manager ON manager.employee_id = report.reports_to
WHERE manager.employee_id <> report.employee_id
