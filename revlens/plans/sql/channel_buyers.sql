-- Distinct buyers per medium, campaign name and source.
SELECT traffic_source.medium AS medium, traffic_source.name AS name, traffic_source.source AS source,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS buyers
FROM web_events WHERE event_name = 'purchase'
GROUP BY ALL
