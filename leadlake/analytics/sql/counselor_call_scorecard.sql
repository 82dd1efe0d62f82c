-- uses: silver_calls
SELECT counselor_id, date_trunc('month', call_datetime)::DATE AS call_month, count(*) AS call_count,
    count(DISTINCT user_id) AS called_users, count(*) FILTER (call_outcome = 'CONNECTED') AS connected_count,
    connected_count / nullif(count(*) FILTER (call_outcome IN ('CONNECTED', 'NO_ANSWER')), 0) AS connect_rate,
    coalesce(sum(duration_seconds) FILTER (call_outcome = 'CONNECTED' AND duration_seconds >= 0), 0)::BIGINT
        AS talk_seconds,
    median(duration_seconds::DOUBLE) FILTER (call_outcome = 'CONNECTED' AND duration_seconds >= 0) AS median_seconds
FROM silver_calls
GROUP BY 1, 2
