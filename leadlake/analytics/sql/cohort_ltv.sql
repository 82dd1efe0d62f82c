-- uses: current_users successful_payments
WITH members AS (
    SELECT user_id, date_trunc('month', created_at + INTERVAL 330 MINUTE)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM current_users
    WHERE created_at IS NOT NULL
), cells AS (
    SELECT cohort_month, greatest(date_diff('month', cohort_month, paid_at), 0)::INTEGER AS month_offset, cohort_users,
        count(DISTINCT user_id) AS paying_users, sum(worth)::BIGINT AS net_revenue
    FROM members JOIN successful_payments USING (user_id)
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_users AS cumulative_ltv
FROM cells
