-- uses: classified_lines record_fields
WITH records AS (
    SELECT object_key, line_no,
        max(as_bigint) FILTER (field_name = 'payment_id') AS payment_id,
        max(as_bigint) FILTER (field_name = 'user_id') AS user_id,
        max(as_bigint) FILTER (field_name = 'amount') AS amount,
        max(as_text) FILTER (field_name = 'payment_status') AS payment_status,
        max(as_timestamp) FILTER (field_name = 'payment_datetime') AS payment_datetime,
        max(as_timestamp) FILTER (field_name = 'updated_at') AS updated_at,
        coalesce(max(as_text) FILTER (field_name = 'payment_mode'), 'UNKNOWN') AS payment_mode,
        max(as_text) FILTER (field_name = 'failure_reason') AS failure_reason,
        coalesce(max(as_text) FILTER (field_name = 'currency'), 'UNKNOWN') AS currency,
        'api_payments' AS source, batch_id,
        count(*) FILTER (field_name = 'payment_id') > 0 AS has_id,
        count(*) FILTER (field_name = 'payment_datetime') > 0 AS has_time
    FROM classified_lines AS lines LEFT JOIN record_fields USING (object_key, line_no)
    WHERE lines.feed = 'payments' AND kind = 'RECORD'
    GROUP BY ALL
)
SELECT * EXCLUDE (has_id, has_time)
FROM records
QUALIFY NOT (bool_or(has_id) OVER (PARTITION BY object_key) AND bool_or(has_time) OVER (PARTITION BY object_key))
    OR row_number() OVER (PARTITION BY object_key, payment_id ORDER BY payment_datetime DESC NULLS LAST, line_no) = 1
