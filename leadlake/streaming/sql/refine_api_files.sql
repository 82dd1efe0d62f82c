-- uses: classified_lines silver_payments silver_campaigns
WITH files AS (
    SELECT object_key, decoded_key, feed, batch_id, count(*) FILTER (kind = 'RECORD') AS record_count,
        count(*) FILTER (kind = 'BAD') AS bad_lines
    FROM classified_lines
    GROUP BY ALL
), written AS (
    SELECT object_key, count(*) AS kept FROM silver_payments GROUP BY ALL
    UNION ALL
    SELECT object_key, count(*) FROM silver_campaigns GROUP BY ALL
)
SELECT object_key, decoded_key, feed,
    CASE WHEN feed IS NULL THEN 'IGNORED' WHEN record_count = 0 THEN 'EMPTY' ELSE 'WRITTEN' END AS status,
    record_count, bad_lines, coalesce(kept, 0) AS rows_written,
    if(record_count > 0, replace(replace(decoded_key, 'bronze/', 'silver/'), '.json', '.parquet'), NULL) AS silver_key,
    if(record_count > 0, batch_id, NULL) AS batch_id
FROM files LEFT JOIN written USING (object_key)
