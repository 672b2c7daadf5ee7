-- Rows per event name.
SELECT event_name, CAST(count(*) AS BIGINT) AS events FROM web_events GROUP BY event_name
