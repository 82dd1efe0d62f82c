-- uses: current_payments current_refunds
SELECT payment_id, user_id, payment_datetime + INTERVAL 330 MINUTE AS paid_at, coalesce(amount, 0) AS revenue,
    count(refund_id) AS refund_count, coalesce(sum(refund_amount), 0)::BIGINT AS refunded,
    coalesce(amount, 0) - coalesce(sum(refund_amount), 0)::BIGINT AS worth,
    min(refund_datetime) + INTERVAL 330 MINUTE AS first_refund_at,
    max(refund_datetime) + INTERVAL 330 MINUTE AS last_refund_at
FROM current_payments LEFT JOIN current_refunds USING (payment_id)
WHERE payment_status = 'SUCCESS'
GROUP BY payment_id, user_id, payment_datetime, amount
