SELECT ethnicity,
       count(DISTINCT participant_id) AS participants,
       count(DISTINCT participant_id) FILTER (diagnosed_gdm IN (0, 1)) AS tested,
       count(DISTINCT participant_id) FILTER (diagnosed_gdm = 1) AS diagnosed,
       count(DISTINCT participant_id)
           FILTER (diagnosed_gdm = 1 AND 1 IN (previous_gdm, family_history))
           AS diagnosed_with_history,
       count(DISTINCT participant_id) FILTER (diagnosed_gdm = 1 AND insulin_metformin = 'Insulin')
           AS insulin_only,
       count(DISTINCT participant_id) FILTER (pre_eclampsia = 1) AS with_preeclampsia,
       count(DISTINCT participant_id) FILTER (ohd25_v1 > 0 AND 2 * ohd25_v3 < ohd25_v1)
           AS vitamin_d_halved,
       CAST((20000 * diagnosed + tested) // nullif(2 * tested, 0) * 0.01 AS DECIMAL(5, 2))
           AS gdm_percentage
FROM study_enrolment LEFT JOIN study_results USING (participant_id)
GROUP BY ethnicity
