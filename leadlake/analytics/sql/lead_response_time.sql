-- uses: current_opportunities current_calls
WITH waits AS (
    SELECT assigned_counselor_id AS counselor_id,
        date_sub('minute', created_at, min(call_datetime) FILTER (call_datetime >= created_at)) AS minutes
    FROM current_opportunities LEFT JOIN current_calls USING (opportunity_id)
    WHERE assigned_counselor_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY opportunity_id, assigned_counselor_id, created_at
)
SELECT counselor_id, count(*) AS lead_count, count(minutes) AS called_leads,
    count(*) FILTER (minutes < 24 * 60) AS called_within_a_day, median(minutes::DOUBLE) AS median_minutes
FROM waits
GROUP BY counselor_id
