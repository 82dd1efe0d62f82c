SELECT 'users' AS table_name, user_id AS key_id, updated_at AS version, updated_at, run_id, extracted_at FROM users
UNION ALL SELECT 'counselors', counselor_id, updated_at, updated_at, run_id, extracted_at FROM counselors
UNION ALL SELECT 'opportunities', opportunity_id, updated_at, updated_at, run_id, extracted_at FROM opportunities
UNION ALL SELECT 'lead_status_history', id, updated_at, updated_at, run_id, extracted_at FROM lead_status_history
UNION ALL SELECT 'activities', activity_id, activity_date, NULL, run_id, extracted_at FROM activities
UNION ALL SELECT 'calls', call_id, call_datetime, NULL, run_id, extracted_at FROM calls
UNION ALL SELECT 'sessions', session_id, session_datetime, NULL, run_id, extracted_at FROM sessions
UNION ALL SELECT 'session_attendance', attendance_id, joined_at, NULL, run_id, extracted_at FROM session_attendance
UNION ALL SELECT 'refunds', refund_id, refund_datetime, NULL, run_id, extracted_at FROM refunds
