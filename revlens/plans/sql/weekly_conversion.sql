-- Sessions, purchase events and purchases per 100 sessions per week.
WITH e AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS d,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
    FROM web_events
), w AS (
    SELECT d - CAST(dayofweek(d) AS INTEGER) AS week,
           count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL)
           AS sessions,
           count(*) FILTER (WHERE event_name = 'purchase') AS purchases
    FROM e GROUP BY 1
)
SELECT week, CAST(sessions AS BIGINT) AS sessions, CAST(purchases AS BIGINT) AS purchases,
       round(100.0 * purchases / nullif(sessions, 0), 1) AS cvr
FROM w
