-- uses: current_users
SELECT user_id, name,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(name, ' ')), ' ')], ' ')
        AS proper_name,
    lower(trim(email, ' ')) AS email, city, created_at + INTERVAL 330 MINUTE AS created_at,
    updated_at + INTERVAL 330 MINUTE AS updated_at, run_id, 'mysql_users' AS source, run_id AS batch_id
FROM current_users
