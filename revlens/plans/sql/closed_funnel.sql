-- Closed funnel: users reaching each step after all earlier steps, in time order.
WITH e AS (SELECT user_pseudo_id AS u, event_name AS n, event_timestamp AS ts FROM web_events
           WHERE user_pseudo_id IS NOT NULL),
s1 AS (SELECT u, min(ts) AS t FROM e WHERE n = 'select_item' GROUP BY u),
s2 AS (SELECT e.u, min(e.ts) AS t FROM e JOIN s1 ON e.u = s1.u AND e.ts >= s1.t WHERE n = 'view_item' GROUP BY e.u),
s3 AS (SELECT e.u, min(e.ts) AS t FROM e JOIN s2 ON e.u = s2.u AND e.ts >= s2.t WHERE n = 'add_to_cart' GROUP BY e.u),
s4 AS (SELECT e.u, min(e.ts) AS t FROM e JOIN s3 ON e.u = s3.u AND e.ts >= s3.t WHERE n = 'purchase' GROUP BY e.u),
c AS (
    SELECT 1 AS step_number, 'select_item' AS step, (SELECT count(*) FROM s1) AS users
    UNION ALL SELECT 2, 'view_item', (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'add_to_cart', (SELECT count(*) FROM s3)
    UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4)
)
SELECT CAST(step_number AS INTEGER) AS step_number, step, CAST(users AS BIGINT) AS users,
       round(100.0 * users / nullif((SELECT count(*) FROM s1), 0), 2) AS rate
FROM c
