-- uses: acquired_users successful_payments
SELECT platform, count(DISTINCT a.user_id) AS user_count, count(DISTINCT p.user_id) AS paying_users,
    coalesce(sum(worth), 0)::BIGINT AS net_revenue, net_revenue / user_count AS ltv
FROM acquired_users AS a LEFT JOIN successful_payments AS p ON p.user_id = a.user_id
GROUP BY platform
