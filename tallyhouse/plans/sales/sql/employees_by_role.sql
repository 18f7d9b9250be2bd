SELECT * EXCLUDE (territory_ids) FROM employees
WHERE title = 'Sales Representative' AND country = 'USA'
