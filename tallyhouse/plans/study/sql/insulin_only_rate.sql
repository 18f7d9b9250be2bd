SELECT count(*) AS diagnosed,
       count(*) FILTER (insulin_metformin = 'Insulin') AS insulin_only,
       CAST((20000 * insulin_only + diagnosed) // nullif(2 * diagnosed, 0) * 0.01 AS DECIMAL(5, 2))
           AS insulin_percentage
FROM study_results
WHERE diagnosed_gdm = 1
