WITH observed AS (
    SELECT counselor_id, counselor_name, team_name, manager_name,
        updated_at + INTERVAL 330 MINUTE AS effective_start_date
    FROM counselors
    WHERE counselor_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY counselor_id, updated_at
        ORDER BY extracted_at DESC, counselor_name DESC NULLS LAST, team_name DESC NULLS LAST,
            manager_name DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT *
    FROM observed
    QUALIFY [counselor_name, team_name, manager_name] IS DISTINCT FROM
        lag([counselor_name, team_name, manager_name]) OVER (PARTITION BY counselor_id ORDER BY effective_start_date)
)
SELECT *,
    lead(effective_start_date) OVER (PARTITION BY counselor_id ORDER BY effective_start_date) AS effective_end_date,
    effective_end_date IS NULL AS is_active
FROM starts
