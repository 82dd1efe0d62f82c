-- uses: current_opportunities current_lead_status_history current_calls current_sessions current_campaigns
-- uses: current_activities
WITH strays AS (
    SELECT 'opportunities' AS table_name, 'stage' AS column_name, stage AS bad_value, opportunity_id AS key_id
    FROM current_opportunities WHERE stage NOT IN ('NEW', 'CONTACTED', 'QUALIFIED', 'WON')
    UNION ALL SELECT 'lead_status_history', 'status', status, id
    FROM current_lead_status_history WHERE status NOT IN ('NEW', 'CONTACTED', 'QUALIFIED', 'WON')
    UNION ALL SELECT 'calls', 'call_outcome', call_outcome, call_id
    FROM current_calls WHERE call_outcome NOT IN ('CONNECTED', 'NO_ANSWER')
    UNION ALL SELECT 'sessions', 'session_type', session_type, session_id
    FROM current_sessions WHERE session_type NOT IN ('INTERVIEW', 'CLOSURE')
    UNION ALL SELECT 'campaigns', 'platform', platform, campaign_id
    FROM current_campaigns WHERE platform NOT IN ('facebook', 'google')
    UNION ALL SELECT 'activities', 'activity_type', activity_type, activity_id
    FROM current_activities
        WHERE activity_type NOT IN ('EMAIL_SENT', 'EMAIL_OPENED', 'MEETING_SCHEDULED', 'MEETING_HELD')
)
SELECT table_name, column_name, bad_value, count(*) AS row_count, min(key_id) AS first_key FROM strays GROUP BY ALL
