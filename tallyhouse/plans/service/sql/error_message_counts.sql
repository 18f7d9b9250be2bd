WITH failures AS (
    SELECT call_id, request_name, status,
           [(doc ->> path) FOR path IN ['$.message', '$.error', '$.errorMessage']
            IF json_type(doc, path) = 'VARCHAR' AND (doc ->> path) <> ''] AS texts
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM api_calls WHERE status >= 400)
)
SELECT *, regexp_matches(error_text, '[^\t-\r\x{85}\p{Z}]') AS meaningful
FROM (SELECT request_name, status, lower(coalesce(texts[1], '')) AS error_text,
             count(*) AS call_count
      FROM failures GROUP BY ALL)
