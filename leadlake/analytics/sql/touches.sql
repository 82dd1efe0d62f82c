-- uses: silver_activities
SELECT activity_id, user_id, campaign_id, activity_date
FROM silver_activities
WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL AND activity_date IS NOT NULL
