-- uses: silver_sessions current_session_attendance
SELECT session_id, session_type, session_datetime, mentor_id
FROM silver_sessions ANTI JOIN current_session_attendance USING (session_id)
