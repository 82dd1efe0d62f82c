-- uses: successful_payments touches
WITH pairs AS (
    SELECT campaign_id, worth, count(*) OVER (PARTITION BY payment_id) AS touch_count,
        row_number() OVER (PARTITION BY payment_id ORDER BY activity_date, activity_id) AS place
    FROM successful_payments AS p LEFT JOIN touches AS t ON t.user_id = p.user_id AND activity_date <= paid_at
)
SELECT campaign_id, sum(if(place = 1, worth, 0))::BIGINT AS first_touch,
    sum(if(place = touch_count, worth, 0))::BIGINT AS last_touch, sum(worth / touch_count) AS linear_credit
FROM pairs
GROUP BY campaign_id
