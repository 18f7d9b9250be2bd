SELECT participant_id, edd_v1, us_edd AS ultrasound_date, edd_consistent_with_lmp,
       CAST(edd_v1 - us_edd AS INTEGER) AS date_difference
FROM study_results JOIN study_enrolment USING (participant_id)
