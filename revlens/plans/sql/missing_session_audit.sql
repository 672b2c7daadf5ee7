-- Events without a session id.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, CAST(NULL AS BIGINT) AS session_id
FROM web_events
WHERE list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NULL
