-- Distinct users over the whole clickstream.
SELECT CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users FROM web_events
