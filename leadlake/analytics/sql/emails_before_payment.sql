-- uses: acquired_users successful_payments silver_activities
WITH payers AS (
    SELECT user_id, platform, min(paid_at) AS first_paid_at
    FROM acquired_users JOIN successful_payments USING (user_id)
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT p.user_id, platform,
        count(*) FILTER (activity_type = 'EMAIL_SENT' AND activity_date < first_paid_at) AS emails
    FROM payers AS p LEFT JOIN silver_activities USING (user_id)
    GROUP BY ALL
)
SELECT platform, count(*) AS paying_users, sum(emails)::BIGINT AS email_count, avg(emails) AS avg_emails,
    max(emails) AS max_emails
FROM counted
GROUP BY platform
