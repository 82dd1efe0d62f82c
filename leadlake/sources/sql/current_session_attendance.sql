SELECT *
FROM session_attendance
WHERE attendance_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY attendance_id
    ORDER BY joined_at DESC NULLS LAST, extracted_at DESC NULLS LAST, session_id DESC NULLS LAST,
        user_id DESC NULLS LAST, attended_flag DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
