-- uses: current_campaigns
SELECT campaign_id, coalesce(platform, 'UNKNOWN') AS platform, source AS campaign_source, daily_spend, clicks,
    campaign_date, updated_at + INTERVAL 330 MINUTE AS updated_at, ad_format, conversion_rate, region
FROM current_campaigns
