SELECT CASE diagnosed_gdm WHEN 1 THEN 'with_GDM' WHEN 0 THEN 'Non_GDM' END AS gdm_status,
       count(*) AS patient_count
FROM study_results
WHERE diagnosed_gdm IS NOT NULL
GROUP BY ALL
