-- uses: transitions
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT opportunity_id) AS lead_count,
    avg(seconds) AS avg_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM transitions
GROUP BY from_status, to_status
