-- uses: current_activities current_opportunities
SELECT activity_id, opportunity_id, a.user_id, o.user_id AS lead_user_id, a.campaign_id,
    o.campaign_id AS lead_campaign_id,
    a.user_id IS DISTINCT FROM o.user_id AS user_differs,
        a.campaign_id IS DISTINCT FROM o.campaign_id AS campaign_differs
FROM current_activities AS a JOIN current_opportunities AS o USING (opportunity_id)
WHERE user_differs OR campaign_differs
