-- uses: current_payments counselor_assignments counselor_history
WITH paid AS (
    SELECT payment_id, user_id, payment_datetime + INTERVAL 330 MINUTE AS payment_datetime FROM current_payments
)
SELECT p.*, a.counselor_id, a.effective_start_date AS assigned_since, team_name, manager_name
FROM paid AS p
ASOF LEFT JOIN counselor_assignments AS a ON a.user_id = p.user_id AND payment_datetime >= a.effective_start_date
ASOF LEFT JOIN counselor_history AS c ON c.counselor_id = a.counselor_id AND payment_datetime >= c.effective_start_date
