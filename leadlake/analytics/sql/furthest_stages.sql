-- uses: current_opportunities current_lead_status_history
SELECT opportunity_id, user_id, campaign_id, created_at,
    max(greatest(
        list_position(['NEW', 'CONTACTED', 'QUALIFIED', 'WON'], stage),
        list_position(['NEW', 'CONTACTED', 'QUALIFIED', 'WON'], status)
    )) AS furthest
FROM current_opportunities LEFT JOIN current_lead_status_history USING (opportunity_id)
GROUP BY ALL
