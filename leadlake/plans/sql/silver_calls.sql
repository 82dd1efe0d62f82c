-- uses: current_calls
SELECT * EXCLUDE (extracted_at) REPLACE (call_datetime + INTERVAL 330 MINUTE AS call_datetime),
    'mysql_calls' AS source, run_id AS batch_id
FROM current_calls
