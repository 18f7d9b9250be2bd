WITH effective AS (
    SELECT DISTINCT call_id, record_id, called_at, request_name, TRY_CAST(vitals AS JSON) AS doc
    FROM api_calls
    WHERE (request_name = 'create_patient' AND status = 201)
       OR (request_name = 'delete_patient' AND status = 200)
       OR (request_name = 'update_patient' AND status = 200 AND json_type(doc) = 'OBJECT')
),
since_last_reset AS (
    SELECT * FROM effective
    QUALIFY count(*) FILTER (request_name <> 'update_patient') OVER (
        PARTITION BY record_id ORDER BY called_at, call_id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0
),
entries AS (
    SELECT record_id,
           max(called_at) FILTER (request_name = 'create_patient') AS created_at,
           count(*) - 1 AS report_count,
           last(doc ORDER BY called_at, call_id) FILTER (request_name = 'update_patient') AS report
    FROM since_last_reset GROUP BY record_id HAVING created_at IS NOT NULL
),
measured AS (
    SELECT *,
           [TRY_CAST(CAST(json_extract(report, path) AS VARCHAR) AS DOUBLE)
            FOR path IN ['$.Weight', '$.Height', '$.Temperature', '$.SP', '$.DP']] AS vitals
    FROM entries
)
SELECT record_id, first_name, last_name, created_at, report_count, vitals[1] AS weight,
       vitals[2] AS height, vitals[3] AS temperature, vitals[4] AS sp, vitals[5] AS dp
FROM measured
LEFT JOIN (SELECT DISTINCT record_id, first_name, last_name FROM intake_records) USING (record_id)
