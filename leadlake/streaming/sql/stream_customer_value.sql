-- uses: successful_payments
SELECT user_id, count(*) AS payment_count, sum(revenue)::BIGINT AS revenue, sum(refund_count)::BIGINT AS refund_count,
    sum(refunded)::BIGINT AS refunded, sum(worth)::BIGINT AS net_revenue
FROM successful_payments
WHERE user_id IS NOT NULL
GROUP BY user_id
