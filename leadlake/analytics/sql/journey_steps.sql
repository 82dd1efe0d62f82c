-- uses: successful_payments touches
WITH journeys AS (
    SELECT user_id,
        ['START'] || list(campaign_id::VARCHAR ORDER BY activity_date, activity_id)
            || [if(first_paid_at IS NULL, 'LOST', 'PAID')] AS states
    FROM touches LEFT JOIN (SELECT user_id, min(paid_at) AS first_paid_at FROM successful_payments GROUP BY ALL)
        USING (user_id)
    WHERE first_paid_at IS NULL OR activity_date <= first_paid_at
    GROUP BY user_id, first_paid_at
)
SELECT user_id, unnest(states[:-2]) AS origin, unnest(states[2:]) AS target FROM journeys
