-- uses: current_opportunities current_lead_status_history current_activities
WITH leads AS (
    SELECT opportunity_id, created_at + INTERVAL 7 DAY AS cutoff FROM current_opportunities WHERE created_at IS NOT NULL
), wins AS (
    SELECT opportunity_id AS lead_id, updated_at AS won_at FROM current_lead_status_history WHERE status = 'WON'
)
SELECT opportunity_id, EXISTS (FROM wins WHERE lead_id = opportunity_id AND won_at > cutoff)::INTEGER AS label,
    opportunity_id % 5 = 0 AS is_test,
    (
        SELECT count(*)
        FROM current_activities AS a
        WHERE a.opportunity_id = leads.opportunity_id AND activity_type IN ('EMAIL_OPENED', 'MEETING_HELD')
            AND activity_date <= cutoff
    ) AS response_count
FROM leads
WHERE NOT EXISTS (FROM wins WHERE lead_id = opportunity_id AND won_at <= cutoff)
