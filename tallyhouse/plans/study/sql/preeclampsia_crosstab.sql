SELECT CAST(ghp AS VARCHAR) AS gestational_hypertension,
       nullif(count(*) FILTER (pre_eclampsia = 1), 0) AS preeclampsia_1,
       nullif(count(*) FILTER (pre_eclampsia = 0), 0) AS preeclampsia_0,
       nullif(count(*) FILTER (pre_eclampsia IS NULL), 0) AS preeclampsia_null
FROM study_results JOIN study_enrolment USING (participant_id)
GROUP BY ghp
