-- uses: current_opportunities
SELECT coalesce(stage, 'UNKNOWN') AS stage, count(*) AS lead_count,
    count(*) - count(assigned_counselor_id) AS unassigned_count, unassigned_count / lead_count AS leakage_rate
FROM current_opportunities
GROUP BY 1
