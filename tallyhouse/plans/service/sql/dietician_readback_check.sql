WITH calls AS (
    SELECT DISTINCT call_id, record_id, called_at, request_name, status,
           CAST(TRY_CAST(body AS JSON) -> '$.id' AS VARCHAR) AS spelled,
           if(regexp_full_match(spelled, '-?[1-9]\d*'), TRY_CAST(spelled AS BIGINT), NULL) AS id
    FROM api_calls WHERE request_name IN ('create_dietician', 'get_dietician')
),
episodes AS (
    SELECT *,
           count(*) FILTER (request_name = 'create_dietician')
               OVER (PARTITION BY record_id ORDER BY called_at, call_id) AS episode
    FROM calls
),
successes AS (
    SELECT record_id, episode, id AS created_id
    FROM episodes WHERE request_name = 'create_dietician' AND status = 201
)
SELECT call_id, record_id, created_id, id AS returned_id,
       CASE WHEN created_id IS NULL THEN 'skipped'
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN id IS DISTINCT FROM created_id THEN 'wrong_id'
            ELSE 'passed' END AS outcome
FROM episodes LEFT JOIN successes USING (record_id, episode)
WHERE request_name = 'get_dietician'
