WITH folders AS (
    SELECT 'payments' AS feed, date_trunc('hour', extracted_at) AS arrival, count(*) AS record_count,
        count(DISTINCT payment_id) AS distinct_ids,
        count(payment_id) + count(user_id) + count(amount) + count(payment_status) + count(payment_datetime)
            + count(updated_at) + count(payment_mode) + count(failure_reason) + count(currency) AS field_count,
        coalesce(sum(amount), 0)::BIGINT AS money
    FROM payments
    GROUP BY ALL
    UNION ALL
    SELECT 'campaigns', date_trunc('hour', extracted_at), count(*), count(DISTINCT campaign_id),
        count(campaign_id) + count(platform) + count(source) + count(daily_spend) + count(clicks)
            + count(campaign_date) + count(updated_at) + count(ad_format) + count(conversion_rate) + count(region),
        coalesce(sum(daily_spend), 0)::BIGINT
    FROM campaigns
    GROUP BY ALL
)
SELECT 'bronze/' || feed || strftime(arrival, '/year=%Y/month=%m/day=%d/hour=%H') AS folder, * EXCLUDE (arrival)
FROM folders
