-- uses: current_payments
SELECT f.payment_id, f.user_id, f.payment_datetime + INTERVAL 330 MINUTE AS failed_at, s.payment_id AS recovered_by,
    date_sub('second', f.payment_datetime, s.payment_datetime) AS recovery_seconds
FROM current_payments AS f
LEFT JOIN (SELECT * FROM current_payments WHERE payment_status = 'SUCCESS') AS s
    ON s.user_id = f.user_id AND s.payment_datetime > f.payment_datetime
WHERE f.payment_status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY f.payment_id ORDER BY s.payment_datetime, s.payment_id) = 1
