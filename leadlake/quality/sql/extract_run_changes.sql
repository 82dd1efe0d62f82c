WITH wide AS (
    SELECT 'users' AS table_name, user_id AS key_id, updated_at AS version, * FROM users
    UNION ALL BY NAME SELECT 'counselors' AS table_name, counselor_id AS key_id, updated_at AS version, *
    FROM counselors
    UNION ALL BY NAME SELECT 'opportunities' AS table_name, opportunity_id AS key_id, updated_at AS version, *
    FROM opportunities
    UNION ALL BY NAME SELECT 'lead_status_history' AS table_name, id AS key_id, updated_at AS version, *
    FROM lead_status_history
    UNION ALL BY NAME SELECT 'activities' AS table_name, activity_id AS key_id, activity_date AS version,
        opportunity_id AS activity_lead_id, * FROM activities
    UNION ALL BY NAME SELECT 'calls' AS table_name, call_id AS key_id, call_datetime AS version, * FROM calls
    UNION ALL BY NAME SELECT 'sessions' AS table_name, session_id AS key_id, session_datetime AS version, *
    FROM sessions
    UNION ALL BY NAME SELECT 'session_attendance' AS table_name, attendance_id AS key_id, joined_at AS version, *
    FROM session_attendance
    UNION ALL BY NAME SELECT 'refunds' AS table_name, refund_id AS key_id, refund_datetime AS version, * FROM refunds
), ranked AS (
    -- Equal rows of a key share a rank. The list keeps the column order of each of the nine tables.
    SELECT table_name, key_id, extracted_at, dense_rank() OVER (
        PARTITION BY table_name, key_id
        ORDER BY version DESC, name DESC, email DESC, city DESC, counselor_name DESC, team_name DESC, manager_name DESC,
            activity_lead_id DESC, session_id DESC, user_id DESC, assigned_counselor_id DESC, campaign_id DESC,
                stage DESC,
            created_at DESC, activity_type DESC, notes DESC, counselor_id DESC, opportunity_id DESC, status DESC,
            duration_seconds DESC, call_outcome DESC, call_type DESC, session_type DESC, mentor_id DESC,
            attended_flag DESC, payment_id DESC, refund_amount DESC, reason DESC
    ) AS content
    FROM wide
), compared AS (
    SELECT table_name, key_id, extracted_at, count(*) AS copies,
        min(content) = lag(min(content)) OVER (PARTITION BY table_name, key_id ORDER BY extracted_at) AS same
    FROM ranked
    GROUP BY table_name, key_id, extracted_at
)
SELECT table_name, extracted_at, sum(copies)::BIGINT AS row_count,
    sum(if(key_id IS NULL, copies, 0))::BIGINT AS null_key_rows,
        row_count - null_key_rows - count(key_id) AS surplus_rows,
    count(key_id) FILTER (same IS NULL) AS new_keys, count(key_id) FILTER (NOT same) AS changed_keys,
    count(key_id) FILTER (same) AS unchanged_keys
FROM compared
GROUP BY table_name, extracted_at
