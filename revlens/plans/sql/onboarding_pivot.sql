-- Onboarding events per month and step.
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(event_timestamp) / 86400000000) AS INTEGER))
            AS DATE) AS month,
       CAST(count(*) FILTER (WHERE event = 'registration') AS BIGINT) AS registration,
       CAST(count(*) FILTER (WHERE event = 'email-verification') AS BIGINT) AS email_verification,
       CAST(count(*) FILTER (WHERE event = 'profile-completion') AS BIGINT) AS profile_completion,
       CAST(count(*) FILTER (WHERE event = 'setup-completion') AS BIGINT) AS setup_completion,
       CAST(count(*) FILTER (WHERE event = 'trial-start') AS BIGINT) AS trial_start,
       CAST(count(*) FILTER (WHERE event = 'first-payment') AS BIGINT) AS first_payment
FROM product_events WHERE event_timestamp IS NOT NULL
GROUP BY 1
