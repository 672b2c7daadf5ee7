-- Per landing page (last path segment) of session starts: sessions, purchases in them and conversion.
WITH e AS (
    SELECT user_pseudo_id AS u, event_name,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
           list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS loc
    FROM web_events
), s AS (SELECT * FROM e WHERE u IS NOT NULL AND sid IS NOT NULL),
starts AS (
    SELECT DISTINCT CASE WHEN regexp_matches(loc, '/([a-zA-Z0-9_-]+)/?$')
                         THEN regexp_extract(loc, '/([a-zA-Z0-9_-]+)/?$', 1) END AS page, u, sid
    FROM s WHERE event_name = 'session_start'
), p AS (SELECT u, sid, count(*) AS n FROM s WHERE event_name = 'purchase' GROUP BY ALL)
SELECT page, CAST(count(*) AS BIGINT) AS sessions, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS purchases,
       round(100.0 * coalesce(sum(p.n), 0) / count(*), 2) AS conversion
FROM starts LEFT JOIN p USING (u, sid)
GROUP BY page
