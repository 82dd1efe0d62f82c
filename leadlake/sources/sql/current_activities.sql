SELECT *
FROM activities
WHERE activity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY activity_id
    ORDER BY activity_date DESC NULLS LAST, extracted_at DESC NULLS LAST, opportunity_id DESC NULLS LAST,
        user_id DESC NULLS LAST, campaign_id DESC NULLS LAST, activity_type DESC NULLS LAST,
        notes DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
