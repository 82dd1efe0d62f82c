WITH outcomes AS (
    SELECT DISTINCT payment_id, payment_datetime, payment_status, coalesce(payment_mode, 'UNKNOWN') AS payment_mode
    FROM payments
    WHERE payment_id IS NOT NULL AND payment_datetime IS NOT NULL AND payment_status IN ('SUCCESS', 'FAILED')
)
SELECT date_trunc('hour', payment_datetime + INTERVAL 330 MINUTE) AS hour_start, payment_mode,
    count(*) AS outcome_count,
    count(*) FILTER (payment_status = 'FAILED') AS failed_count, failed_count / outcome_count AS failure_rate
FROM outcomes
GROUP BY 1, 2
