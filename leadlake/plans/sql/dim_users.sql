-- uses: user_history
SELECT sha256(user_id || '@' || effective_start_date) AS user_sk, * FROM user_history
