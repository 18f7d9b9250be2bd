SELECT employee_id, first_name, last_name, title, reports_to,
       employee_id || 'linkedin_profile' AS linkedin_profile
FROM employees
