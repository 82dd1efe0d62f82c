SELECT *
FROM lead_status_history
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST, opportunity_id DESC NULLS LAST,
        status DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
