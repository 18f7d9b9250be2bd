WITH bodies AS (
    SELECT DISTINCT call_id, record_id, TRY_CAST(body AS JSON) AS doc
    FROM api_calls WHERE request_name = 'create_dietician' AND status = 201
),
created AS (
    SELECT call_id, record_id, doc ->> '$.id' AS created_id,
           [(doc ->> path) FOR path IN ['$.Email', '$.email']
            IF json_type(doc, path) = 'VARCHAR' AND (doc ->> path) <> ''] AS addresses
    FROM bodies
    WHERE regexp_full_match(doc -> '$.id', '".+"|-?[1-9]\d*')
)
SELECT call_id, record_id, created_id, coalesce(addresses[1], email) AS email,
       len(addresses) > 0 AS from_body
FROM created LEFT JOIN (SELECT DISTINCT record_id, email FROM intake_records) USING (record_id)
