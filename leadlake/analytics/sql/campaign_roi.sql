-- uses: fact_payments
WITH totals AS (
    SELECT campaign_id, coalesce(platform, 'UNKNOWN') AS platform, daily_spend AS spend, clicks,
        (SELECT count(*) FROM current_opportunities AS o WHERE o.campaign_id = c.campaign_id) AS lead_count,
        (SELECT coalesce(sum(f.net_revenue), 0)::BIGINT FROM fact_payments AS f WHERE f.campaign_id = c.campaign_id)
            AS net_revenue
    FROM current_campaigns AS c
)
SELECT *, (net_revenue - spend) / nullif(spend, 0) AS roi, spend / nullif(clicks, 0) AS cost_per_click FROM totals
