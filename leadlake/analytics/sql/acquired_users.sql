-- uses: current_users current_opportunities current_campaigns
SELECT user_id, coalesce(platform, 'UNKNOWN') AS platform
FROM current_opportunities AS o JOIN current_users USING (user_id) LEFT JOIN current_campaigns USING (campaign_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY o.created_at NULLS LAST, opportunity_id) = 1
