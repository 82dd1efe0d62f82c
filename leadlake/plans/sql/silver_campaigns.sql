-- uses: classified_lines record_fields
WITH records AS (
    SELECT object_key, line_no,
        max(as_bigint) FILTER (field_name = 'campaign_id') AS campaign_id,
        max(as_text) FILTER (field_name = 'platform') AS platform,
        max(as_text) FILTER (field_name = 'source') AS campaign_source,
        max(as_bigint) FILTER (field_name = 'daily_spend') AS daily_spend,
        max(as_bigint) FILTER (field_name = 'clicks') AS clicks,
        max(as_date) FILTER (field_name = 'campaign_date') AS campaign_date,
        max(as_date) FILTER (field_name = 'start_date') AS start_date,
        max(as_timestamp) FILTER (field_name = 'updated_at') AS updated_at,
        max(as_text) FILTER (field_name = 'ad_format') AS ad_format,
        max(as_double) FILTER (field_name = 'conversion_rate') AS conversion_rate,
        max(as_text) FILTER (field_name = 'region') AS region,
        'api_campaigns' AS source, batch_id,
        count(*) FILTER (field_name = 'campaign_id') > 0 AS has_id,
        count(*) FILTER (field_name = 'updated_at') > 0 AS has_time
    FROM classified_lines AS lines LEFT JOIN record_fields USING (object_key, line_no)
    WHERE lines.feed = 'campaigns' AND kind = 'RECORD'
    GROUP BY ALL
), dated AS (
    SELECT *, if(bool_or(has_time) OVER (PARTITION BY object_key), updated_at, start_date) AS recency FROM records
)
SELECT * EXCLUDE (has_id, has_time, recency)
FROM dated
QUALIFY NOT bool_or(has_id) OVER (PARTITION BY object_key)
    OR row_number() OVER (PARTITION BY object_key, campaign_id ORDER BY recency DESC NULLS LAST, line_no) = 1
