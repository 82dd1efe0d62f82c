WITH observed AS (
    SELECT user_id, name, lower(trim(users.email, ' ')) AS email, city,
        updated_at + INTERVAL 330 MINUTE AS effective_start_date
    FROM users
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, updated_at
        ORDER BY extracted_at DESC, name DESC NULLS LAST, users.email DESC NULLS LAST, city DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT *
    FROM observed
    QUALIFY [name, email, city]
        IS DISTINCT FROM lag([name, email, city]) OVER (PARTITION BY user_id ORDER BY effective_start_date)
)
SELECT *, lead(effective_start_date) OVER (PARTITION BY user_id ORDER BY effective_start_date) AS effective_end_date,
    effective_end_date IS NULL AS is_active
FROM starts
