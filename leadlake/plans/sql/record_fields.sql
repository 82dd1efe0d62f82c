-- uses: classified_lines
WITH records AS (
    SELECT *, CASE WHEN kind = 'RECORD' THEN line END AS record FROM classified_lines WHERE kind = 'RECORD'
), named AS (
    SELECT *, unnest(json_keys(record)) AS field_name FROM records
)
SELECT object_key, line_no, feed, arrived_at, field_name, record ->> ('$."' || field_name || '"') AS as_text,
    CASE WHEN regexp_full_match(as_text, '-?\d+(\.0)?')
        THEN TRY_CAST(split_part(as_text, '.', 1) AS BIGINT) END AS as_bigint,
    CASE WHEN isfinite(TRY_CAST(as_text AS DOUBLE)) THEN TRY_CAST(as_text AS DOUBLE) END AS as_double,
    CASE WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
        THEN TRY_CAST(as_text AS TIMESTAMP) END AS as_timestamp,
    CASE WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\d') THEN TRY_CAST(as_text AS DATE) END AS as_date
FROM named
