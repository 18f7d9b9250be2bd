SELECT participant_id, json_extract_string(TRY_CAST(sample_data AS JSON), '$.name') AS name,
       birth_weight
FROM study_results
WHERE birth_weight = 3.52 AND name IS NOT NULL
