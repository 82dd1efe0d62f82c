-- uses: successful_payments silver_session_attendance
WITH payers AS (
    SELECT user_id, min(first_refund_at) AS cutoff,
        CASE WHEN sum(refunded) <= 0 THEN 'NONE' WHEN sum(refunded) < sum(revenue) / 2 THEN 'UNDER_HALF'
            ELSE 'HALF_OR_MORE' END AS refund_band
    FROM successful_payments
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING sum(revenue) > 0
)
SELECT refund_band, count(DISTINCT user_id) AS user_count,
    count(attended_flag) FILTER (cutoff IS NULL OR joined_at < cutoff) AS known_count,
    count(*) FILTER (attended_flag AND (cutoff IS NULL OR joined_at < cutoff)) AS attended_count,
    attended_count / nullif(known_count, 0) AS attendance_rate
FROM payers LEFT JOIN silver_session_attendance USING (user_id)
GROUP BY refund_band
