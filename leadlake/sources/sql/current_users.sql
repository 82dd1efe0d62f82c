SELECT *
FROM users
WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST, name DESC NULLS LAST,
        email DESC NULLS LAST, city DESC NULLS LAST, created_at DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
