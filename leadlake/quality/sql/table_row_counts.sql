-- uses: extracted_rows
WITH names AS (
    SELECT unnest(['users', 'counselors', 'opportunities', 'lead_status_history', 'activities', 'calls', 'sessions',
        'session_attendance', 'refunds']) AS table_name
)
SELECT table_name, 'OK' AS status, count(run_id) AS row_count
FROM names LEFT JOIN extracted_rows USING (table_name) GROUP BY ALL
UNION ALL SELECT 'payments', 'OK', count(*) FROM payments
UNION ALL SELECT 'campaigns', 'OK', count(*) FROM campaigns
UNION ALL SELECT 'mentors', 'MISSING', NULL
