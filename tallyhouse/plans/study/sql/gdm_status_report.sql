SELECT participant_id, still_birth, diagnosed_gdm, previous_gdm,
       format('Participant: {}, Still-birth: {}, GDM: {}, Previous GDM: {}',
              participant_id, coalesce(still_birth, '<NULL>'), diagnosed_gdm,
              coalesce(CAST(previous_gdm AS VARCHAR), '<NULL>')) AS notice
FROM study_results JOIN study_enrolment USING (participant_id)
WHERE diagnosed_gdm = 1
