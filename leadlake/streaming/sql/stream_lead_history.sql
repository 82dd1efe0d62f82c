WITH observed AS (
    SELECT opportunity_id, stage, assigned_counselor_id, updated_at + INTERVAL 330 MINUTE AS effective_start_date
    FROM opportunities
    WHERE opportunity_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY opportunity_id, updated_at
        ORDER BY extracted_at DESC, user_id DESC NULLS LAST, assigned_counselor_id DESC NULLS LAST,
            campaign_id DESC NULLS LAST, stage DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT *
    FROM observed
    WINDOW in_order AS (PARTITION BY opportunity_id ORDER BY effective_start_date)
    QUALIFY row_number() OVER in_order = 1 OR stage IS DISTINCT FROM lag(stage) OVER in_order
        OR assigned_counselor_id IS DISTINCT FROM lag(assigned_counselor_id) OVER in_order
)
SELECT *,
    lead(effective_start_date) OVER (PARTITION BY opportunity_id ORDER BY effective_start_date) AS effective_end_date,
    effective_end_date IS NULL AS is_active
FROM starts
