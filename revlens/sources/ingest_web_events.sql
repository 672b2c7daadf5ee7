-- Rows per clickstream shard that pass validation and that are quarantined.
WITH checked AS (
    SELECT event_date,
           regexp_full_match(event_date, '[0-9]{8}')
               AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
               AND event_timestamp IS NOT NULL
               AND coalesce(length(event_name), 0) > 0 AS valid
    FROM web_events
)
SELECT event_date,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS written,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS quarantined
FROM checked
GROUP BY event_date
