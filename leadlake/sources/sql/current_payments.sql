SELECT *
FROM payments
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY payment_datetime DESC NULLS LAST, extracted_at DESC NULLS LAST, user_id DESC NULLS LAST,
        amount DESC NULLS LAST, payment_status DESC NULLS LAST, updated_at DESC NULLS LAST,
        payment_mode DESC NULLS LAST, failure_reason DESC NULLS LAST, currency DESC NULLS LAST,
        run_id DESC NULLS LAST
) = 1
