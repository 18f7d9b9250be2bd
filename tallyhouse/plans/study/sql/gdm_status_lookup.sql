WITH requests (requested_id) AS (
    SELECT participant_id FROM study_results UNION SELECT participant_id FROM study_enrolment
),
answers AS (
    SELECT participant_id, still_birth, diagnosed_gdm, previous_gdm
    FROM study_results JOIN study_enrolment USING (participant_id)
    WHERE diagnosed_gdm = 1
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY still_birth NULLS LAST) = 1
)
SELECT * FROM requests LEFT JOIN answers ON participant_id = requested_id
