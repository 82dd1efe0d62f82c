-- uses: current_opportunities
SELECT * EXCLUDE (extracted_at)
        REPLACE (created_at + INTERVAL 330 MINUTE AS created_at, updated_at + INTERVAL 330 MINUTE AS updated_at),
    'mysql_opportunities' AS source, run_id AS batch_id
FROM current_opportunities
