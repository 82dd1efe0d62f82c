-- uses: dim_users dim_counselors dim_campaigns fact_payments fact_activities
SELECT 'dim_users' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS entity_count,
    min(effective_start_date) AS first_time, max(effective_start_date) AS last_time, NULL::BIGINT AS net_revenue
FROM dim_users
UNION ALL
SELECT 'dim_counselors', count(*), count(DISTINCT counselor_id), min(effective_start_date), max(effective_start_date),
    NULL
FROM dim_counselors
UNION ALL
SELECT 'dim_campaigns', count(*), count(DISTINCT campaign_id), min(updated_at), max(updated_at), NULL
FROM dim_campaigns
UNION ALL
SELECT 'fact_payments', count(*), count(DISTINCT payment_id), min(payment_datetime), max(payment_datetime),
    coalesce(sum(net_revenue), 0)::BIGINT
FROM fact_payments
UNION ALL
SELECT 'fact_activities', count(*), count(DISTINCT activity_id), min(activity_date), max(activity_date), NULL
FROM fact_activities
