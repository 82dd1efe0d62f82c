-- uses: current_session_attendance
SELECT user_id, count(*) FILTER (attended_flag) AS attended_count, count(*) FILTER (NOT attended_flag) AS missed_count,
    count(*) FILTER (attended_flag IS NULL) AS unknown_count,
    attended_count / nullif(attended_count + missed_count, 0) AS engagement_score
FROM current_session_attendance
WHERE user_id IS NOT NULL
GROUP BY user_id
