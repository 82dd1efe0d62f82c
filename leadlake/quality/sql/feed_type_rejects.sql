-- uses: record_fields known_fields
SELECT object_key, line_no, field_name, feed, expected_type
FROM record_fields JOIN known_fields USING (feed, field_name)
WHERE as_text IS NOT NULL AND CASE expected_type
    WHEN 'bigint' THEN as_bigint IS NULL
    WHEN 'double' THEN as_double IS NULL
    WHEN 'timestamp' THEN as_timestamp IS NULL
    WHEN 'date' THEN as_date IS NULL
END
