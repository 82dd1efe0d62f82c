WITH changes AS (
    SELECT *, updated_at + INTERVAL 330 MINUTE AS local_at,
        list_position(['NEW', 'CONTACTED', 'QUALIFIED', 'WON'], status) AS place
    FROM lead_status_history
)
SELECT opportunity_id, first(status ORDER BY local_at DESC, id DESC, place DESC) AS latest_status,
    max(local_at) AS latest_at, arg_max(status, place) AS furthest_status,
    min(local_at) FILTER (status = 'CONTACTED') AS first_contacted_at,
    min(local_at) FILTER (status = 'WON') AS first_won_at
FROM changes
WHERE id IS NOT NULL AND opportunity_id IS NOT NULL AND local_at IS NOT NULL AND place IS NOT NULL
GROUP BY opportunity_id
