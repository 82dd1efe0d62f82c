-- uses: current_session_attendance
SELECT * EXCLUDE (extracted_at) REPLACE (joined_at + INTERVAL 330 MINUTE AS joined_at),
    'mysql_session_attendance' AS source, run_id AS batch_id
FROM current_session_attendance
