SELECT *
FROM refunds
WHERE refund_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY refund_id
    ORDER BY refund_datetime DESC NULLS LAST, extracted_at DESC NULLS LAST, payment_id DESC NULLS LAST,
        refund_amount DESC NULLS LAST, reason DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
