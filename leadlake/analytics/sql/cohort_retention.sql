-- uses: successful_payments silver_session_attendance
WITH payers AS (
    SELECT user_id, date_trunc('month', min(paid_at))::DATE AS cohort_month
    FROM successful_payments
    WHERE user_id IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY user_id
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users FROM payers
)
SELECT cohort_month, date_diff('month', cohort_month, joined_at)::INTEGER AS month_offset, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention_rate
FROM members JOIN silver_session_attendance USING (user_id)
WHERE attended_flag AND joined_at >= cohort_month
GROUP BY 1, 2, 3
