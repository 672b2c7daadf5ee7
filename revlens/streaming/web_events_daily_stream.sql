-- Daily event, user, funnel and revenue counts by UTC day of the event timestamp.
SELECT CAST(to_timestamp(event_timestamp / 1000000) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS events,
       count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (WHERE event_name = 'session_start') AS session_starts,
       count(*) FILTER (WHERE event_name = 'view_item') AS view_items,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       coalesce(sum(event_value_in_usd) FILTER (WHERE event_name = 'purchase'), 0.0) AS revenue
FROM web_events
GROUP BY 1
