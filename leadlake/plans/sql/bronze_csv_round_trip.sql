SELECT *, strftime(extracted_at, '%Y') AS run_year, strftime(extracted_at, '%m') AS run_month,
    strftime(extracted_at, '%d') AS run_day
FROM activities
