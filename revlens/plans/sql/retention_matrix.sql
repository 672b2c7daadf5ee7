-- Weekly retention triangle by first active week.
WITH w AS (
    SELECT DISTINCT user_pseudo_id,
           (DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER))
           - CAST(dayofweek(DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER)) AS INTEGER)
           AS wk
    FROM web_events WHERE user_pseudo_id IS NOT NULL
), c AS (
    SELECT *, min(wk) OVER (PARTITION BY user_pseudo_id) AS cohort_week FROM w
), o AS (SELECT cohort_week, CAST((wk - cohort_week) / 7 AS INTEGER) AS k FROM c)
SELECT cohort_week,
       CAST(count(*) FILTER (WHERE k = 0) AS BIGINT) AS m0, CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS m1,
       CAST(count(*) FILTER (WHERE k = 2) AS BIGINT) AS m2, CAST(count(*) FILTER (WHERE k = 3) AS BIGINT) AS m3,
       CAST(count(*) FILTER (WHERE k = 4) AS BIGINT) AS m4, CAST(count(*) FILTER (WHERE k = 5) AS BIGINT) AS m5,
       CAST(count(*) FILTER (WHERE k = 6) AS BIGINT) AS m6, CAST(count(*) FILTER (WHERE k = 7) AS BIGINT) AS m7,
       CAST(count(*) FILTER (WHERE k = 8) AS BIGINT) AS m8, CAST(count(*) FILTER (WHERE k = 9) AS BIGINT) AS m9,
       CAST(count(*) FILTER (WHERE k = 10) AS BIGINT) AS m10, CAST(count(*) FILTER (WHERE k = 11) AS BIGINT) AS m11,
       CAST(count(*) FILTER (WHERE k = 12) AS BIGINT) AS m12, CAST(count(*) FILTER (WHERE k = 13) AS BIGINT) AS m13
FROM o GROUP BY cohort_week
