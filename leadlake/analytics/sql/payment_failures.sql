-- uses: current_payments
SELECT coalesce(payment_mode, 'UNKNOWN') AS payment_mode, count(*) AS attempt_count,
    count(*) FILTER (payment_status = 'SUCCESS') AS success_count,
    count(*) FILTER (payment_status = 'FAILED') AS failed_count,
    failed_count / nullif(failed_count + success_count, 0) AS failure_rate,
    count(*) FILTER (payment_status = 'FAILED' AND failure_reason = 'INSUFFICIENT_FUNDS') AS insufficient_funds,
    count(*) FILTER (payment_status = 'FAILED' AND failure_reason = 'NETWORK_ERROR') AS network_error,
    failed_count - insufficient_funds - network_error AS other_reason,
    coalesce(sum(amount) FILTER (payment_status = 'FAILED'), 0)::BIGINT AS failed_amount
FROM current_payments
GROUP BY 1
