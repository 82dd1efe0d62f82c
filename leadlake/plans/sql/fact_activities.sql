-- uses: silver_activities silver_users current_opportunities current_campaigns
SELECT activity_id, a.user_id, a.opportunity_id, a.campaign_id, activity_type, activity_date, proper_name, city,
    stage, assigned_counselor_id, coalesce(platform, 'UNKNOWN') AS platform, c.source AS campaign_source
FROM silver_activities AS a
LEFT JOIN silver_users AS u ON u.user_id = a.user_id
LEFT JOIN current_opportunities AS o ON o.opportunity_id = a.opportunity_id
LEFT JOIN current_campaigns AS c ON c.campaign_id = a.campaign_id
