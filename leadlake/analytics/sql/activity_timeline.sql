-- uses: silver_activities current_campaigns
SELECT activity_id, user_id, row_number() OVER in_order AS sequence_no, activity_date, activity_type,
    date_sub('second', lag(activity_date) OVER in_order, activity_date) AS gap_seconds, campaign_id,
    coalesce(platform, 'UNKNOWN') AS platform
FROM silver_activities LEFT JOIN current_campaigns USING (campaign_id)
WHERE user_id IS NOT NULL AND activity_date IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id ORDER BY activity_date, activity_id)
