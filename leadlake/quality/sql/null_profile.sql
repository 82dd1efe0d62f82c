WITH filled AS (
    SELECT 'users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM users
    UNION ALL BY NAME SELECT 'counselors' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM counselors
    UNION ALL BY NAME SELECT 'opportunities' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM opportunities
    UNION ALL BY NAME SELECT 'lead_status_history' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM lead_status_history
    UNION ALL BY NAME SELECT 'activities' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM activities
    UNION ALL BY NAME SELECT 'calls' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM calls
    UNION ALL BY NAME SELECT 'sessions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sessions
    UNION ALL BY NAME SELECT 'session_attendance' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM session_attendance
    UNION ALL BY NAME SELECT 'refunds' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM refunds
    UNION ALL BY NAME SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM payments
    UNION ALL BY NAME SELECT 'campaigns' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM campaigns
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count,
    null_count / nullif(row_count, 0) AS null_rate, 10 * null_count > 3 * row_count AS over_limit
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count, run_id, extracted_at))
    INTO NAME column_name VALUE filled_count)
