-- uses: silver_opportunities silver_lead_status_history
SELECT o.opportunity_id, stage, o.updated_at, status AS last_status, h.updated_at AS last_status_at
FROM silver_opportunities AS o
LEFT JOIN silver_lead_status_history AS h
    ON h.opportunity_id = o.opportunity_id AND status IS NOT NULL AND h.updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.opportunity_id ORDER BY h.updated_at DESC, id DESC) = 1
    AND stage IS DISTINCT FROM status
