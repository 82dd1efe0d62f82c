-- uses: current_users current_opportunities silver_activities silver_calls current_session_attendance
-- uses: successful_payments
SELECT user_id, coalesce(o.n, 0) AS opportunity_count, coalesce(a.n, 0) AS activity_count,
    coalesce(c.n, 0) AS call_count,
    coalesce(s.n, 0) AS sessions_attended, coalesce(p.n, 0) AS payment_count, coalesce(p.returned, 0) AS refund_count,
    coalesce(p.net, 0) AS net_revenue, greatest(a.latest, c.latest) AS last_contact_at,
    CASE WHEN p.returned > 0 THEN 'REFUNDED' WHEN p.n > 0 THEN 'PAYING' WHEN o.n > 0 THEN 'LEAD' ELSE 'REGISTERED' END
        AS lifecycle_stage
FROM current_users
LEFT JOIN (SELECT user_id, count(*) AS n FROM current_opportunities GROUP BY ALL) AS o USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n, max(activity_date) AS latest FROM silver_activities GROUP BY ALL) AS a
    USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n, max(call_datetime) AS latest FROM silver_calls GROUP BY ALL) AS c
    USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM current_session_attendance WHERE attended_flag GROUP BY ALL) AS s
    USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS n, sum(refund_count)::BIGINT AS returned, sum(worth)::BIGINT AS net
    FROM successful_payments
    GROUP BY ALL
) AS p USING (user_id)
