-- uses: classified_lines
SELECT object_key, line_no, feed, if(ltrim(line, ' ')[1] = '{', 'BROKEN_OBJECT', 'NOT_AN_OBJECT') AS error_type, line
FROM classified_lines
WHERE kind = 'BAD'
