-- uses: current_refunds current_payments
SELECT refund_id, r.payment_id,
    CASE WHEN r.payment_id IS NOT NULL THEN
        sum(coalesce(refund_amount, 0)) OVER (PARTITION BY r.payment_id ORDER BY refund_datetime NULLS FIRST, refund_id)
    END::BIGINT AS refunded_so_far,
    CASE
        WHEN p.payment_id IS NULL THEN 'NO_PAYMENT'
        WHEN payment_status IS DISTINCT FROM 'SUCCESS' THEN 'NOT_SUCCESSFUL'
        WHEN refund_datetime < payment_datetime THEN 'BEFORE_PAYMENT'
        WHEN refunded_so_far > coalesce(amount, 0) THEN 'OVER_REFUNDED'
        ELSE 'OK'
    END AS finding
FROM current_refunds AS r LEFT JOIN current_payments AS p ON p.payment_id = r.payment_id
