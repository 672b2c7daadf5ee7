-- Page views and session starts per user.
SELECT user_pseudo_id,
       CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_view,
       CAST(count(*) FILTER (WHERE event_name = 'session_start') AS BIGINT) AS session_start
FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
