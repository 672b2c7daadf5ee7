-- Weekly retention as a share of each first-week cohort, one row per cohort week and week number.
-- Each user's first week comes from a grouped minimum joined back to the user's active weeks.
WITH weeks AS (
    SELECT DISTINCT user_pseudo_id,
           (DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER))
           - CAST(dayofweek(DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER)) AS INTEGER)
           AS wk
    FROM web_events WHERE user_pseudo_id IS NOT NULL
), firsts AS (
    SELECT user_pseudo_id, min(wk) AS cohort_week FROM weeks GROUP BY user_pseudo_id
), counted AS (
    SELECT f.cohort_week, CAST((w.wk - f.cohort_week) / 7 AS INTEGER) AS week_number, count(*) AS users
    FROM weeks w JOIN firsts f USING (user_pseudo_id)
    GROUP BY ALL
    HAVING CAST((w.wk - f.cohort_week) / 7 AS INTEGER) < 14
)
SELECT c.cohort_week, c.week_number, CAST(c.users AS BIGINT) AS users, CAST(z.users AS BIGINT) AS cohort_users,
       round(100.0 * c.users / z.users, 2) AS retention_pct
FROM counted c JOIN counted z ON z.cohort_week = c.cohort_week AND z.week_number = 0
