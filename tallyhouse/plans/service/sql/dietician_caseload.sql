WITH calls AS (
    SELECT DISTINCT call_id, record_id, called_at, request_name, status,
           CAST(TRY_CAST(body AS JSON) -> if(request_name LIKE '%patient', '$.DieticianId', '$.id')
                AS VARCHAR) AS spelled,
           if(regexp_full_match(spelled, '-?[1-9]\d*'), TRY_CAST(spelled AS BIGINT), NULL) AS id
    FROM api_calls
),
patients AS (
    SELECT id FROM calls
    WHERE (request_name, status) IN (('create_patient', 201), ('delete_patient', 200))
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY called_at DESC, call_id DESC) = 1
        AND request_name = 'create_patient'
),
registrations AS (
    SELECT id, lead(request_name) OVER (PARTITION BY record_id ORDER BY called_at, call_id)
                   IS DISTINCT FROM 'delete_dietician' AS remains
    FROM calls
    WHERE request_name = 'create_dietician' OR (request_name = 'delete_dietician' AND status = 200)
    QUALIFY request_name = 'create_dietician' AND status = 201 AND id IS NOT NULL
)
SELECT id AS dietician_id, coalesce(state, 'unknown') AS state,
       coalesce(patient_count, 0) AS patient_count
FROM (SELECT id, if(bool_or(remains), 'active', 'deleted') AS state FROM registrations GROUP BY id)
FULL JOIN (SELECT id, count(*) AS patient_count FROM patients GROUP BY id) USING (id)
