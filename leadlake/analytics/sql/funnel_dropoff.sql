-- uses: furthest_stages current_users successful_payments
WITH stalled AS (
    SELECT user_id, coalesce(['NEW', 'CONTACTED', 'QUALIFIED', 'WON'][max(furthest)], 'UNKNOWN') AS furthest_stage
    FROM furthest_stages SEMI JOIN current_users USING (user_id) ANTI JOIN successful_payments USING (user_id)
    GROUP BY user_id
)
SELECT furthest_stage, count(*) AS user_count, count(*) / sum(count(*)) OVER () AS share
FROM stalled
GROUP BY furthest_stage
