-- uses: silver_users successful_payments
SELECT user_id, user_id % 5 = 0 AS is_test,
    coalesce(sum(revenue) FILTER (paid_at <= created_at + INTERVAL 30 DAY), 0)::BIGINT AS early_revenue,
    coalesce(sum(worth) FILTER (paid_at > created_at + INTERVAL 30 DAY), 0)::BIGINT AS later_net_revenue
FROM silver_users LEFT JOIN successful_payments USING (user_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
