WITH counts AS (
    SELECT count(*) AS total_diagnosed,
           count(*) FILTER (participant_id IN (SELECT participant_id FROM study_enrolment
                                               WHERE 1 IN (previous_gdm, family_history)))
               AS with_history
    FROM study_results
    WHERE diagnosed_gdm = 1
)
SELECT *,
       CAST((20000 * with_history + total_diagnosed) // nullif(2 * total_diagnosed, 0) * 0.01
            AS DECIMAL(5, 2)) AS percentage_with_history
FROM counts
