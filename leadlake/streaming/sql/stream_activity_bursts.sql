WITH contacts AS (
    SELECT DISTINCT activity_id, user_id, activity_date + INTERVAL 330 MINUTE AS local_at
    FROM activities
    WHERE activity_id IS NOT NULL AND user_id IS NOT NULL AND activity_date IS NOT NULL
), marked AS (
    SELECT *, local_at > lag(local_at) OVER (PARTITION BY user_id ORDER BY local_at) + INTERVAL 24 HOUR AS opens
    FROM contacts
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY local_at) AS burst_no FROM marked
)
SELECT user_id, min(local_at) AS burst_start, max(local_at) AS burst_end, count(*) AS event_count
FROM numbered
GROUP BY user_id, burst_no
