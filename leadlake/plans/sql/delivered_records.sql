WITH offered AS (
    SELECT 'payments' AS feed, amount AS money, payment_id IS NULL OR amount IS NULL AS refused FROM payments
    UNION ALL
    SELECT 'campaigns', daily_spend, campaign_id IS NULL OR daily_spend IS NULL FROM campaigns
)
SELECT feed, count(*) AS record_count, count(*) FILTER (refused) AS failed_count,
    count(*) FILTER (NOT refused) AS sent_count, coalesce(sum(money) FILTER (NOT refused), 0)::BIGINT AS sent_money
FROM offered
GROUP BY feed
