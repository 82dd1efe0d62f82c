WITH RECURSIVE addresses AS (
    SELECT DISTINCT user_id, nullif(lower(trim(email, ' ')), '') AS address FROM users WHERE user_id IS NOT NULL
), reached AS (
    SELECT user_id, user_id AS other FROM addresses
    UNION
    SELECT reached.user_id, theirs.user_id
    FROM reached JOIN addresses AS ours ON ours.user_id = other JOIN addresses AS theirs USING (address)
)
SELECT user_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY user_id
