-- uses: extracted_rows
WITH runs AS (
    SELECT table_name, run_id, max(updated_at) AS newest, max(extracted_at) AS run_timestamp
    FROM extracted_rows
    GROUP BY ALL
    HAVING newest IS NOT NULL
)
SELECT table_name, run_id,
    max(newest) OVER (PARTITION BY table_name ORDER BY run_timestamp, run_id) AS last_watermark,
    run_timestamp,
    row_number() OVER (PARTITION BY table_name ORDER BY run_timestamp DESC, run_id DESC) = 1 AS is_latest
FROM runs
