-- uses: extracted_rows
WITH versions AS (
    SELECT table_name, key_id, updated_at, min(extracted_at) AS arrival
    FROM extracted_rows
    WHERE key_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT table_name, extracted_at, max(updated_at) AS newest FROM extracted_rows GROUP BY ALL
), measured AS (
    SELECT table_name,
        greatest(epoch_us(max(newest) FILTER (extracted_at < arrival)) - epoch_us(updated_at), 0) / 1e6 AS seconds
    FROM versions JOIN runs USING (table_name)
    GROUP BY table_name, key_id, updated_at
)
SELECT table_name,
    CASE WHEN seconds = 0 THEN 'ON_TIME' WHEN seconds <= 2 * 3600 THEN 'LOOKBACK' WHEN seconds <= 24 * 3600 THEN 'DAY'
        WHEN seconds <= 7 * 24 * 3600 THEN 'WEEK' ELSE 'LONGER' END AS band,
    count(*) AS version_count, floor(max(seconds))::BIGINT AS max_late_seconds
FROM measured
GROUP BY ALL
