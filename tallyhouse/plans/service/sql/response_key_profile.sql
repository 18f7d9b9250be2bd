SELECT request_name, status, body_key, count(DISTINCT call_id) AS call_count
FROM (SELECT *, unnest(json_keys(if(json_valid(body), body, NULL))) AS body_key FROM api_calls)
GROUP BY ALL
