-- Users on non-zero lifetime-value events against users on zero-value events.
WITH s AS (
    SELECT CASE WHEN user_ltv.revenue <> 0 THEN 'customers' ELSE 'non customers' END AS user_type,
           user_pseudo_id
    FROM web_events
    WHERE user_ltv.revenue IS NOT NULL
), g AS (
    SELECT user_type, count(*) AS n_rows, count(DISTINCT user_pseudo_id) AS users
    FROM s GROUP BY ALL
)
SELECT user_type,
       round(n_rows / nullif(users, 0), 0) AS avg_events_per_user,
       CAST(users AS BIGINT) AS users_count,
       round(100.0 * users / nullif(lead(users) OVER (ORDER BY user_type), 0), 2) AS share_of_next,
       round(100.0 * min(users) OVER () / nullif(max(users) OVER (), 0), 2) AS min_max_ratio
FROM g
