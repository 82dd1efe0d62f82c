-- uses: current_payments current_refunds
WITH booked (table_name, outcome, money) AS (
    SELECT 'payments', if(payment_id IS NULL, 'KEYLESS', 'SUPERSEDED'), amount
    FROM (FROM payments EXCEPT ALL FROM current_payments)
    UNION ALL
    SELECT 'refunds', if(refund_id IS NULL, 'KEYLESS', 'SUPERSEDED'), refund_amount
    FROM (FROM refunds EXCEPT ALL FROM current_refunds)
    UNION ALL
    SELECT 'payments', if(payment_status = 'SUCCESS', 'COUNTED', 'NOT_SUCCESSFUL'), amount FROM current_payments
    UNION ALL
    SELECT 'refunds',
        CASE WHEN p.payment_id IS NULL THEN 'NO_PAYMENT' WHEN payment_status = 'SUCCESS' THEN 'COUNTED'
            ELSE 'NOT_SUCCESSFUL' END,
        refund_amount
    FROM current_refunds AS r LEFT JOIN current_payments AS p ON p.payment_id = r.payment_id
)
SELECT table_name, outcome, count(*) AS row_count, coalesce(sum(money), 0)::BIGINT AS money FROM booked GROUP BY 1, 2
