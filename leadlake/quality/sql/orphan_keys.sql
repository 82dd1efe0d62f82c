-- uses: current_users current_counselors current_opportunities current_lead_status_history current_activities
-- uses: current_calls current_sessions current_session_attendance current_refunds current_payments current_campaigns
WITH links (child_table, child_column, missing_id, parent_table) AS (
    SELECT 'opportunities', 'user_id', user_id, 'users' FROM current_opportunities
    UNION ALL SELECT 'activities', 'user_id', user_id, 'users' FROM current_activities
    UNION ALL SELECT 'calls', 'user_id', user_id, 'users' FROM current_calls
    UNION ALL SELECT 'session_attendance', 'user_id', user_id, 'users' FROM current_session_attendance
    UNION ALL SELECT 'payments', 'user_id', user_id, 'users' FROM current_payments
    UNION ALL SELECT 'lead_status_history', 'opportunity_id', opportunity_id, 'opportunities'
    FROM current_lead_status_history
    UNION ALL SELECT 'activities', 'opportunity_id', opportunity_id, 'opportunities' FROM current_activities
    UNION ALL SELECT 'calls', 'opportunity_id', opportunity_id, 'opportunities' FROM current_calls
    UNION ALL SELECT 'opportunities', 'campaign_id', campaign_id, 'campaigns' FROM current_opportunities
    UNION ALL SELECT 'activities', 'campaign_id', campaign_id, 'campaigns' FROM current_activities
    UNION ALL SELECT 'opportunities', 'assigned_counselor_id', assigned_counselor_id, 'counselors'
    FROM current_opportunities
    UNION ALL SELECT 'calls', 'counselor_id', counselor_id, 'counselors' FROM current_calls
    UNION ALL SELECT 'session_attendance', 'session_id', session_id, 'sessions' FROM current_session_attendance
    UNION ALL SELECT 'refunds', 'payment_id', payment_id, 'payments' FROM current_refunds
), parents (parent_table, missing_id) AS (
    SELECT 'users', user_id FROM current_users
    UNION ALL SELECT 'opportunities', opportunity_id FROM current_opportunities
    UNION ALL SELECT 'campaigns', campaign_id FROM current_campaigns
    UNION ALL SELECT 'counselors', counselor_id FROM current_counselors
    UNION ALL SELECT 'sessions', session_id FROM current_sessions
    UNION ALL SELECT 'payments', payment_id FROM current_payments
)
SELECT *, count(*) AS row_count
FROM links ANTI JOIN parents USING (parent_table, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
