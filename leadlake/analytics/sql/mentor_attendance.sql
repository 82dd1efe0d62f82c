-- uses: current_sessions current_session_attendance
SELECT mentor_id, session_type, count(DISTINCT session_id) AS session_count,
    count(*) FILTER (attendance_id IS NULL) AS unlogged_sessions, count(attendance_id) AS seat_count,
    count(*) FILTER (attended_flag) AS attended_count,
    attended_count / nullif(count(attended_flag), 0) AS attendance_rate
FROM current_sessions LEFT JOIN current_session_attendance USING (session_id)
GROUP BY mentor_id, session_type
