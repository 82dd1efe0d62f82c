-- uses: silver_lead_status_history
WITH stays AS (
    SELECT status, updated_at::DATE AS first_day,
        lead(updated_at::DATE) OVER (PARTITION BY opportunity_id ORDER BY updated_at, id) AS left_on
    FROM silver_lead_status_history
    WHERE opportunity_id IS NOT NULL AND updated_at IS NOT NULL AND status IN ('NEW', 'CONTACTED', 'QUALIFIED', 'WON')
), days AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY))::DATE AS snapshot_date FROM stays
), cells AS (
    SELECT snapshot_date, unnest(['NEW', 'CONTACTED', 'QUALIFIED', 'WON']) AS status FROM days
)
SELECT snapshot_date, status,
    coalesce(sum(leads) FILTER (first_day <= snapshot_date AND (left_on IS NULL OR left_on > snapshot_date)), 0)::BIGINT
        AS lead_count
FROM cells LEFT JOIN (SELECT *, count(*) AS leads FROM stays GROUP BY ALL) USING (status)
GROUP BY ALL
