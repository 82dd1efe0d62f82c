-- uses: record_fields
WITH records AS (
    SELECT feed, object_key, line_no, arrived_at,
        max(as_bigint) FILTER (field_name = if(feed = 'payments', 'payment_id', 'campaign_id')) AS record_id,
        max(as_bigint) FILTER (field_name = if(feed = 'payments', 'amount', 'daily_spend')) AS money
    FROM record_fields
    GROUP BY ALL
)
SELECT feed, record_id, count(DISTINCT object_key) AS file_count, min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen, count(DISTINCT money) > 1 AS money_differs
FROM records
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING file_count > 1
