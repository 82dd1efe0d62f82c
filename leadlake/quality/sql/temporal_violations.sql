-- uses: silver_activities current_payments silver_users
WITH dated AS (
    SELECT 'activities' AS table_name, activity_id AS key_id, user_id, activity_date AS event_at FROM silver_activities
    UNION ALL
    SELECT 'payments', payment_id, user_id, payment_datetime + INTERVAL 330 MINUTE FROM current_payments
)
SELECT dated.*, created_at AS user_created_at, date_sub('second', event_at, created_at) AS seconds_early
FROM dated JOIN silver_users USING (user_id)
WHERE event_at < created_at
