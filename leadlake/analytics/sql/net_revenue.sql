-- uses: successful_payments
SELECT date_trunc('month', paid_at)::DATE AS payment_month, count(*) AS payment_count, sum(revenue)::BIGINT AS revenue,
    sum(refunded)::BIGINT AS refunded, sum(worth)::BIGINT AS net_revenue
FROM successful_payments
GROUP BY 1
