-- Fewest whole days from first visit to a purchase, per user, with the mean over buyers.
WITH u AS (
    SELECT user_pseudo_id,
           min(CASE WHEN event_name = 'purchase'
                    THEN trunc((event_timestamp - user_first_touch_timestamp) / 86400000000) END) AS days
    FROM web_events WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
)
SELECT user_pseudo_id, CAST(days AS BIGINT) AS days, round((SELECT avg(days) FROM u), 0) AS mean_days
FROM u
