-- uses: current_activities
SELECT activity_id, opportunity_id, user_id, campaign_id,
    CASE WHEN activity_type IN ('EMAIL_SENT', 'EMAIL_OPENED', 'MEETING_SCHEDULED', 'MEETING_HELD')
        THEN activity_type ELSE 'OTHERS' END AS activity_type,
    activity_date + INTERVAL 330 MINUTE AS activity_date, notes, run_id,
    'mysql_activities' AS source, run_id AS batch_id
FROM current_activities
