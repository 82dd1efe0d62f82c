WITH versions AS (
    SELECT *
    FROM opportunities
    WHERE opportunity_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY opportunity_id, updated_at
        ORDER BY extracted_at DESC, user_id DESC NULLS LAST, assigned_counselor_id DESC NULLS LAST,
            campaign_id DESC NULLS LAST, stage DESC NULLS LAST, created_at DESC NULLS LAST
    ) = 1
), effects AS (
    SELECT *,
        if(updated_at = min(updated_at) OVER (PARTITION BY opportunity_id), coalesce(created_at, updated_at),
            updated_at)
            + INTERVAL 330 MINUTE AS effective_start_date
    FROM versions
), decisive AS (
    SELECT user_id, assigned_counselor_id AS counselor_id, effective_start_date
    FROM effects
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, effective_start_date ORDER BY opportunity_id DESC,
        updated_at DESC) = 1
), starts AS (
    SELECT *
    FROM decisive
    QUALIFY [counselor_id]
        IS DISTINCT FROM lag([counselor_id]) OVER (PARTITION BY user_id ORDER BY effective_start_date)
)
SELECT *, lead(effective_start_date) OVER (PARTITION BY user_id ORDER BY effective_start_date) AS effective_end_date,
    effective_end_date IS NULL AS is_active
FROM starts
