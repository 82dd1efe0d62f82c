WITH decoded AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(object_key, '([^%]|%[0-9A-Fa-f]{2})*')
            THEN coalesce(try(url_decode(replace(object_key, '+', ' '))), object_key) ELSE object_key END AS decoded_key
    FROM feed_lines
)
SELECT *,
    CASE WHEN split_part(decoded_key, '/', 2) IN ('payments', 'campaigns')
        THEN split_part(decoded_key, '/', 2) END AS feed,
    string_split(decoded_key, '/')[-1] AS batch_id,
    CASE
        WHEN feed IS NULL THEN 'FOREIGN'
        WHEN trim(line, ' ') = '' THEN 'BLANK'
        WHEN json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' THEN 'RECORD'
        ELSE 'BAD'
    END AS kind
FROM decoded
