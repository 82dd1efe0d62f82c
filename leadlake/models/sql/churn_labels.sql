-- uses: successful_payments silver_session_attendance
WITH payers AS (
    SELECT user_id, min(paid_at) + INTERVAL 21 DAY AS cutoff, max(last_refund_at) AS refunded_at
    FROM successful_payments
    GROUP BY user_id
)
SELECT user_id, coalesce(refunded_at > cutoff, false)::INTEGER AS label, user_id % 5 = 0 AS is_test,
    count(*) FILTER (NOT attended_flag AND joined_at <= cutoff) AS missed_count
FROM payers LEFT JOIN silver_session_attendance USING (user_id)
WHERE user_id IS NOT NULL AND cutoff IS NOT NULL
GROUP BY ALL
