-- uses: current_lead_status_history
SELECT opportunity_id, status AS from_status, lead(status) OVER in_order AS to_status,
    date_sub('second', updated_at, lead(updated_at) OVER in_order) AS seconds
FROM current_lead_status_history
WHERE opportunity_id IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
WINDOW in_order AS (PARTITION BY opportunity_id ORDER BY updated_at, id)
QUALIFY to_status IS NOT NULL
