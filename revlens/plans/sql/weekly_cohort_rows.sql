-- Every event of a known user with its week, first active week and week offset.
WITH w AS (
    SELECT user_pseudo_id,
           (DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER))
           - CAST(dayofweek(DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER)) AS INTEGER)
           AS active_week
    FROM web_events WHERE user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id, active_week,
       min(active_week) OVER (PARTITION BY user_pseudo_id) AS first_active_week,
       CAST((active_week - min(active_week) OVER (PARTITION BY user_pseudo_id)) / 7 AS INTEGER) AS active_week_number
FROM w
