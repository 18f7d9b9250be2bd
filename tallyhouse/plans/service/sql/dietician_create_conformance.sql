WITH records AS (
    SELECT DISTINCT record_id,
           list_bool_and([regexp_matches(coalesce(field, ''), '[^\t-\r\x{85}\p{Z}]') FOR field IN [
               first_name, last_name, contact_number, date_of_birth, email, hospital_name,
               hospital_street, hospital_city, hospital_pincode, education]])
           AND email LIKE '%@%' AND email LIKE '%.%' AS acceptable
    FROM intake_records WHERE record_type = 'dietician'
),
responses AS (
    SELECT *,
           [(doc ->> path) FOR path IN ['$.message', '$.error', '$.errorMessage']
            IF json_type(doc, path) = 'VARCHAR' AND (doc ->> path) <> ''] AS texts
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc
          FROM api_calls WHERE request_name = 'create_dietician')
)
SELECT call_id, record_id, if(acceptable, 201, 400) AS expected_code,
       (status = expected_code) IS TRUE AS status_ok,
       (status_text = if(acceptable, 'Created', 'Bad Request')) IS TRUE AS text_ok,
       (content_type LIKE '%application/json%') IS TRUE AS type_ok,
       if(acceptable, list_contains(json_keys(doc), 'id'),
          regexp_matches(texts[1], '[^\t-\r\x{85}\p{Z}]')) IS TRUE AS body_ok,
       status_ok AND text_ok AND type_ok AND body_ok AS passed
FROM responses JOIN records USING (record_id)
