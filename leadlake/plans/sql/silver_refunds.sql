-- uses: current_refunds
SELECT refund_id, payment_id, refund_amount, reason, refund_datetime + INTERVAL 330 MINUTE AS refund_datetime,
    CASE row_number() OVER (PARTITION BY payment_id ORDER BY refund_datetime NULLS FIRST, refund_id)
        WHEN 1 THEN 'NO' ELSE 'YES' END AS payment_id_discrepancy,
    run_id, 'mysql_refunds' AS source, run_id AS batch_id
FROM current_refunds
