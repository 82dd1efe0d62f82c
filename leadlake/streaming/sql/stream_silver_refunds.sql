-- uses: silver_refunds
SELECT * EXCLUDE (source, batch_id) FROM silver_refunds
