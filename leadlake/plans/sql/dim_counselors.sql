-- uses: counselor_history
SELECT sha256(counselor_id || '@' || effective_start_date) AS counselor_sk, * FROM counselor_history
