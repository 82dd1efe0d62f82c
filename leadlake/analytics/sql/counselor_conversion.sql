-- uses: silver_calls successful_payments
WITH rates AS (
    SELECT counselor_id, count(DISTINCT user_id) AS called_users,
        count(DISTINCT user_id) FILTER (last_paid_at >= call_datetime) AS converted_users,
        converted_users / called_users AS conversion_rate
    FROM silver_calls
    LEFT JOIN (SELECT user_id, max(paid_at) AS last_paid_at FROM successful_payments GROUP BY ALL) USING (user_id)
    WHERE counselor_id IS NOT NULL AND user_id IS NOT NULL AND call_datetime IS NOT NULL
    GROUP BY counselor_id
)
SELECT *, dense_rank() OVER (ORDER BY conversion_rate DESC)::INTEGER AS conversion_rank FROM rates
