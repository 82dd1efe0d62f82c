-- uses: touches
WITH monthly AS (SELECT *, date_trunc('month', activity_date)::DATE AS activity_month FROM touches)
SELECT ['CAMPAIGN_MONTH', 'CAMPAIGN', 'MONTH', 'TOTAL'][grouping(campaign_id, activity_month) + 1] AS grain,
    campaign_id, activity_month, count(*) AS activity_count, count(DISTINCT user_id) AS reach
FROM monthly
GROUP BY CUBE (campaign_id, activity_month)
HAVING count(*) > 0
