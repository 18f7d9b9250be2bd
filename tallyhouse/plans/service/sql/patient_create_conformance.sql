WITH records AS (
    SELECT DISTINCT record_id, expected_message,
           regexp_extract(ltrim(expected_status, ' '), '^\d+') AS digits
    FROM intake_records WHERE record_type = 'patient'
),
responses AS (
    SELECT *,
           [(doc ->> path) FOR path IN ['$.message', '$.error', '$.errorMessage']
            IF json_type(doc, path) = 'VARCHAR' AND (doc ->> path) <> ''] AS texts
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc
          FROM api_calls WHERE request_name = 'create_patient')
)
SELECT call_id, record_id,
       if(length(digits) <= 9, TRY_CAST(digits AS INTEGER), NULL) AS expected_code,
       (status = expected_code) IS TRUE AS status_ok,
       (status_text = if(expected_code = 201, 'Created', 'Bad Request')) IS TRUE AS text_ok,
       (content_type LIKE '%application/json%') IS TRUE AS type_ok,
       if(expected_code = 201,
          list_has_all(json_keys(doc), [
              'patientId', 'FirstName', 'LastName', 'ContactNumber', 'Email', 'Allergy',
              'FoodPreference', 'CuisineCategory', 'DateOfBirth', 'DieticianId', 'FileMorbidity',
              'FileMorbidityCondition']),
          contains(lower(coalesce(texts[1], '')), lower(expected_message))) IS TRUE AS body_ok,
       status_ok AND text_ok AND type_ok AND body_ok AS passed
FROM responses JOIN records USING (record_id)
