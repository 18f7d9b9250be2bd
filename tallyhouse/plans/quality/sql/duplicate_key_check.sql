WITH counts (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'order_details', order_id || ',' || product_id, count(*), count(DISTINCT whole_row)
    FROM order_details whole_row GROUP BY ALL
    UNION ALL
    SELECT 'product_updates', CAST(product_id AS VARCHAR), count(*), count(DISTINCT whole_row)
    FROM product_updates whole_row GROUP BY ALL
    UNION ALL
    SELECT 'order_feed', CAST(order_id AS VARCHAR), count(*), count(DISTINCT whole_row)
    FROM order_feed whole_row GROUP BY ALL
    UNION ALL
    SELECT 'study_results', CAST(participant_id AS VARCHAR), count(*), count(DISTINCT whole_row)
    FROM study_results whole_row GROUP BY ALL
)
SELECT * FROM counts WHERE key_value IS NOT NULL AND row_count > 1
