-- uses: record_fields known_fields
SELECT feed, field_name, count(*) AS record_count, count(*) - count(as_text) AS null_count,
    count(DISTINCT object_key) AS file_count, count(*) / any_value(feed_records) AS presence_rate,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen, count(expected_type) > 0 AS is_known
FROM record_fields
JOIN (SELECT feed, count(*) AS feed_records FROM classified_lines WHERE kind = 'RECORD' GROUP BY feed) USING (feed)
LEFT JOIN known_fields USING (feed, field_name)
GROUP BY feed, field_name
