SELECT 'payments' AS feed,
    unnest(['payment_id', 'user_id', 'amount', 'payment_status', 'payment_datetime', 'updated_at', 'payment_mode',
        'failure_reason', 'currency']) AS field_name,
    unnest(['bigint', 'bigint', 'bigint', 'string', 'timestamp', 'timestamp', 'string', 'string', 'string'])
        AS expected_type
UNION ALL
SELECT 'campaigns',
    unnest(['campaign_id', 'platform', 'source', 'daily_spend', 'clicks', 'campaign_date', 'start_date', 'updated_at',
        'ad_format', 'conversion_rate', 'region']),
    unnest(['bigint', 'string', 'string', 'bigint', 'bigint', 'date', 'date', 'timestamp', 'string', 'double',
        'string'])
