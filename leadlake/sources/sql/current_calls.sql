SELECT *
FROM calls
WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY call_id
    ORDER BY call_datetime DESC NULLS LAST, extracted_at DESC NULLS LAST, user_id DESC NULLS LAST,
        counselor_id DESC NULLS LAST, opportunity_id DESC NULLS LAST, duration_seconds DESC NULLS LAST,
        call_outcome DESC NULLS LAST, call_type DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
