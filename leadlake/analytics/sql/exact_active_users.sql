-- uses: silver_activities silver_calls silver_session_attendance
WITH contacts AS (
    SELECT user_id, activity_date::DATE AS day FROM silver_activities
    UNION ALL SELECT user_id, call_datetime::DATE FROM silver_calls
    UNION ALL SELECT user_id, joined_at::DATE FROM silver_session_attendance WHERE attended_flag
), spread AS (
    SELECT *, unnest(range(30))::INTEGER AS age FROM contacts WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT day + age AS contact_date, count(*) FILTER (age = 0) AS contact_count,
    count(DISTINCT user_id) FILTER (age = 0) AS active_1d, count(DISTINCT user_id) FILTER (age < 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d
FROM spread
GROUP BY 1
HAVING contact_count > 0
