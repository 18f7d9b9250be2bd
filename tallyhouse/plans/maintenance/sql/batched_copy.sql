SELECT *, CAST(count(*) OVER in_batch AS INTEGER) AS batch_rows,
       max(participant_id) OVER in_batch AS batch_last_id
FROM (SELECT *, (row_number() OVER (ORDER BY participant_id) + 99) // 100 AS batch_no
      FROM study_enrolment WHERE participant_id > 0)
WINDOW in_batch AS (PARTITION BY batch_no)
