SELECT title, count(*) AS occurrences
FROM (SELECT title FROM employees UNION ALL SELECT contact_title FROM trade_customers)
GROUP BY ALL
