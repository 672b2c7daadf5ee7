-- Per session, where the session_engaged flag equals 1.
WITH e AS (
    SELECT user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
           list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value AS v
    FROM web_events
)
SELECT user_pseudo_id, session_id,
       CAST(count(*) FILTER (WHERE v.string_value = '1') AS BIGINT) AS string_ones,
       CAST(count(*) FILTER (WHERE v.int_value = 1) AS BIGINT) AS int_ones,
       CAST(count(*) FILTER (WHERE v.float_value = 1.0) AS BIGINT) AS float_ones
FROM e
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
