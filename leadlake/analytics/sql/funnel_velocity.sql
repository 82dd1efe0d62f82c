-- uses: current_lead_status_history
WITH starts AS (
    SELECT opportunity_id, min(updated_at) AS started_at
    FROM current_lead_status_history
    WHERE status = 'CONTACTED' AND opportunity_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY ALL
), durations AS (
    SELECT date_sub('second', started_at, min(updated_at) FILTER (status = 'WON' AND updated_at >= started_at))
        AS seconds
    FROM starts JOIN current_lead_status_history USING (opportunity_id)
    GROUP BY opportunity_id, started_at
)
SELECT count(*) AS contacted_leads, count(seconds) AS won_leads, avg(seconds) AS avg_seconds,
    min(seconds) AS min_seconds, max(seconds) AS max_seconds
FROM durations
