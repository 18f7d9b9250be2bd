SELECT participant_id, ethnicity, hb_change_percent,
       CAST(sum(hb_change_percent) OVER peers AS DOUBLE) / count(hb_change_percent) OVER peers
           AS avg_hb_change
FROM study_results JOIN study_enrolment USING (participant_id)
WINDOW peers AS (PARTITION BY ethnicity)
