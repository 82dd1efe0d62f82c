-- uses: current_payments current_refunds current_opportunities current_campaigns
WITH refunded AS (
    SELECT payment_id, count(*) AS refunds, sum(refund_amount)::BIGINT AS money FROM current_refunds GROUP BY ALL
)
SELECT p.payment_id, p.user_id, amount, payment_status, payment_datetime + INTERVAL 330 MINUTE AS payment_datetime,
    coalesce(refunds, 0) AS refund_count, coalesce(money, 0) AS refund_total,
    if(payment_status = 'SUCCESS', coalesce(amount, 0), 0) AS revenue,
    if(payment_status = 'SUCCESS', coalesce(amount, 0) - coalesce(money, 0), 0) AS net_revenue,
    o.opportunity_id, o.campaign_id, coalesce(platform, 'UNKNOWN') AS platform
FROM current_payments AS p
LEFT JOIN refunded USING (payment_id)
LEFT JOIN current_opportunities AS o ON o.user_id = p.user_id AND o.created_at <= p.payment_datetime
LEFT JOIN current_campaigns AS c ON c.campaign_id = o.campaign_id
QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY o.created_at DESC, o.opportunity_id DESC) = 1
