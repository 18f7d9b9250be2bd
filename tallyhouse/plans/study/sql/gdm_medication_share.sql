WITH counts AS (
    SELECT insulin_metformin, count(*) AS patient_count,
           (SELECT count(*) FROM study_results WHERE diagnosed_gdm = 1) AS diagnosed
    FROM study_results
    WHERE diagnosed_gdm = 1
    GROUP BY insulin_metformin
)
SELECT insulin_metformin,
       CASE insulin_metformin WHEN 'Insulin' THEN 'insulin'
                              WHEN 'MetforminInsulin' THEN 'insulin & metformin'
                              WHEN 'No' THEN 'no-medication'
                              ELSE 'other' END AS medication,
       patient_count,
       CAST((20000 * patient_count + diagnosed) // (2 * diagnosed) * 0.01 AS DECIMAL(5, 2))
           AS percentage
FROM counts
