WITH RECURSIVE above (id, superior) AS (
    SELECT employee_id, reports_to FROM employees
    UNION
    SELECT id, reports_to FROM above JOIN employees ON employee_id = superior
),
traced AS (
    SELECT id,
           bool_or(superior IS NULL) AS sound,
           bool_or(superior = id) AS comes_back,
           min(superior) FILTER (superior NOT IN (SELECT employee_id FROM employees)) AS missing,
           min(superior) FILTER (superior IN (SELECT id FROM above WHERE id = superior)) AS lowest
    FROM above
    GROUP BY id
)
SELECT id AS employee_id,
       CASE WHEN missing IS NOT NULL THEN 'missing_manager'
            WHEN comes_back THEN 'in_cycle'
            ELSE 'under_cycle' END AS cause,
       coalesce(missing, lowest) AS anchor_id
FROM traced
WHERE NOT sound
