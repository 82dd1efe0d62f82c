-- uses: extracted_rows
WITH versions AS (
    SELECT table_name, version, extracted_at FROM extracted_rows
    UNION ALL SELECT 'payments', payment_datetime, extracted_at FROM payments
    UNION ALL SELECT 'campaigns', updated_at, extracted_at FROM campaigns
), paused AS (
    SELECT *, lag(extracted_at) OVER (PARTITION BY table_name ORDER BY extracted_at) AS earlier FROM versions
), names AS (
    SELECT unnest(['users', 'counselors', 'opportunities', 'lead_status_history', 'activities', 'calls', 'sessions',
        'session_attendance', 'refunds', 'payments', 'campaigns']) AS table_name,
        (SELECT max(extracted_at) FROM versions) AS as_of
)
SELECT table_name, count(DISTINCT extracted_at) AS run_count, max(extracted_at) AS last_run_at,
    max(version) AS newest_version,
    max(date_sub('second', earlier, extracted_at)) FILTER (earlier < extracted_at) AS longest_pause_seconds,
    date_sub('second', newest_version, as_of) AS staleness_seconds,
    date_sub('second', last_run_at, as_of) AS silent_seconds,
    run_count = 0 OR silent_seconds > coalesce(longest_pause_seconds, 0) AS is_overdue
FROM names LEFT JOIN paused USING (table_name)
GROUP BY table_name, as_of
