-- uses: current_sessions
SELECT * EXCLUDE (extracted_at) REPLACE (session_datetime + INTERVAL 330 MINUTE AS session_datetime),
    'mysql_sessions' AS source, run_id AS batch_id
FROM current_sessions
