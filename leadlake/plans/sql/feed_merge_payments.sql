-- uses: current_payments silver_payments
WITH candidates AS (
    SELECT *, 'TABLE' AS origin FROM current_payments
    UNION ALL BY NAME
    SELECT silver_payments.*, arrived_at, 'FEED' AS origin
    FROM silver_payments JOIN classified_lines USING (object_key, line_no)
    WHERE payment_id IS NOT NULL
)
SELECT payment_id, user_id, amount, payment_status, payment_datetime, updated_at,
    coalesce(payment_mode, 'UNKNOWN') AS payment_mode, failure_reason, coalesce(currency, 'UNKNOWN') AS currency,
    origin, count(*) OVER (PARTITION BY payment_id) AS candidate_count
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY payment_datetime DESC NULLS LAST, origin, arrived_at DESC, object_key DESC, line_no
) = 1
