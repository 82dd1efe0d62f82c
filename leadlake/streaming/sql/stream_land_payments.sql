SELECT * EXCLUDE (run_id, extracted_at),
    strftime(extracted_at, 'bronze/payments/year=%Y/month=%m/day=%d/hour=%H') AS folder
FROM payments
