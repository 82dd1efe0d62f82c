-- uses: current_counselors
SELECT * EXCLUDE (extracted_at) REPLACE (updated_at + INTERVAL 330 MINUTE AS updated_at),
    'mysql_counselors' AS source, run_id AS batch_id
FROM current_counselors
