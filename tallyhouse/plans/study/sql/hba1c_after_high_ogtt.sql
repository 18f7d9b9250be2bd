SELECT max(hba1c_v3) AS highest_hba1c, min(hba1c_v3) AS lowest_hba1c,
       CAST(sum(hba1c_v3) AS DOUBLE) / count(hba1c_v3) AS average_hba1c
FROM study_results
WHERE ogtt_high_10 = 1
