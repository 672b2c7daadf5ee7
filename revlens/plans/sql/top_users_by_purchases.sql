-- The 20 users with the most purchase events.
SELECT user_pseudo_id, CAST(count(*) AS BIGINT) AS purchases
FROM web_events WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
ORDER BY purchases DESC, user_pseudo_id
LIMIT 20
