-- uses: extracted_rows
WITH sightings AS (
    SELECT table_name, key_id, max(extracted_at) AS last_seen_at, count(DISTINCT extracted_at) AS loads_seen
    FROM extracted_rows
    WHERE key_id IS NOT NULL AND table_name IN ('activities', 'calls', 'sessions', 'session_attendance', 'refunds')
    GROUP BY ALL
)
SELECT table_name, key_id, last_seen_at, min(extracted_at) AS missing_since, loads_seen
FROM sightings JOIN (SELECT DISTINCT table_name, extracted_at FROM extracted_rows) USING (table_name)
WHERE extracted_at > last_seen_at
GROUP BY ALL
