SELECT participant_id, edd_v1, edd_consistent_with_lmp, still_birth, ethnicity, family_history
FROM study_results JOIN study_enrolment USING (participant_id)
WHERE year(edd_v1) = 2015 AND ethnicity = 'White'
