SELECT *
FROM sessions
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY session_id
    ORDER BY session_datetime DESC NULLS LAST, extracted_at DESC NULLS LAST, session_type DESC NULLS LAST,
        mentor_id DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
