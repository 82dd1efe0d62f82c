-- uses: successful_payments counselor_at_payment user_history
SELECT coalesce(city, 'UNKNOWN') AS city, coalesce(team_name, 'UNKNOWN') AS team_name, count(*) AS payment_count,
    count(DISTINCT p.user_id) AS paying_users, sum(revenue)::BIGINT AS revenue, sum(worth)::BIGINT AS net_revenue
FROM successful_payments AS p
JOIN counselor_at_payment USING (payment_id)
ASOF LEFT JOIN user_history AS u ON u.user_id = p.user_id AND paid_at >= u.effective_start_date
GROUP BY 1, 2
