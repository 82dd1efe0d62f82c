SELECT *
FROM opportunities
WHERE opportunity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY opportunity_id
    ORDER BY updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST, user_id DESC NULLS LAST,
        assigned_counselor_id DESC NULLS LAST, campaign_id DESC NULLS LAST, stage DESC NULLS LAST,
        created_at DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
