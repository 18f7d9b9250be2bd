WITH RECURSIVE levels AS (
    SELECT employee_id, 0 AS level FROM employees WHERE reports_to IS NULL
    UNION ALL
    SELECT e.employee_id, level + 1 FROM employees e JOIN levels m ON e.reports_to = m.employee_id
), gaps AS (
    SELECT participant_id, (edd_v1 - us_edd)::INT AS days
    FROM study_results JOIN study_enrolment USING (participant_id)
)
SELECT 'due_dates' AS report, row_number() OVER (ORDER BY participant_id, days NULLS LAST) AS row_no,
       participant_id AS row_id, days AS measure
FROM gaps
UNION ALL
SELECT 'hierarchy', row_number() OVER (ORDER BY level, employee_id), employee_id, level FROM levels
