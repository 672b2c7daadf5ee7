-- Per UTC day and user, the ordered array of event names.
SELECT DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS date_,
       user_pseudo_id,
       list({'event_name': event_name} ORDER BY event_timestamp, event_name) AS events
FROM web_events
GROUP BY ALL
