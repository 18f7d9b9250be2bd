SELECT DISTINCT call_id, record_id, called_at, status,
       if(length(digits) <= 9, TRY_CAST(digits AS INTEGER), NULL) AS expected_code,
       (status = expected_code) IS TRUE AS status_ok
FROM api_calls
JOIN (SELECT record_id, regexp_extract(ltrim(expected_status, ' '), '^\d+') AS digits
      FROM intake_records WHERE record_type = 'patient' GROUP BY ALL) USING (record_id)
WHERE request_name = 'create_patient'
