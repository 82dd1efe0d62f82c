-- uses: furthest_stages current_campaigns
SELECT date_trunc('month', created_at + INTERVAL 330 MINUTE)::DATE AS lead_month,
    coalesce(platform, 'UNKNOWN') AS platform, count(*) AS lead_count, count(*) FILTER (furthest >= 2) AS contacted,
    count(*) FILTER (furthest >= 3) AS qualified, count(*) FILTER (furthest = 4) AS won, won / lead_count AS win_rate
FROM furthest_stages LEFT JOIN current_campaigns USING (campaign_id)
GROUP BY 1, 2
