SELECT *
FROM counselors
WHERE counselor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY counselor_id
    ORDER BY updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST, counselor_name DESC NULLS LAST,
        team_name DESC NULLS LAST, manager_name DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
