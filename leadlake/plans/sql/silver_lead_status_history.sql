-- uses: current_lead_status_history
SELECT * EXCLUDE (extracted_at) REPLACE (updated_at + INTERVAL 330 MINUTE AS updated_at),
    'mysql_lead_status_history' AS source, run_id AS batch_id
FROM current_lead_status_history
