-- User and value at the highest lifetime value and at the highest purchase revenue.
WITH p AS (SELECT * FROM web_events WHERE event_name = 'purchase'),
l AS (
    SELECT user_pseudo_id AS u, user_ltv.revenue AS v FROM p WHERE user_ltv.revenue IS NOT NULL
    ORDER BY v DESC, user_pseudo_id ASC NULLS LAST LIMIT 1
), r AS (
    SELECT user_pseudo_id AS u, ecommerce.purchase_revenue AS v FROM p WHERE ecommerce.purchase_revenue IS NOT NULL
    ORDER BY v DESC, user_pseudo_id ASC NULLS LAST LIMIT 1
)
SELECT (SELECT u FROM l) AS user_max_ltv, (SELECT v FROM l) AS max_ltv,
       (SELECT u FROM r) AS user_max_revenue, (SELECT v FROM r) AS max_revenue,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE user_ltv.revenue > 100) AS ltv_above_100,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE user_ltv.revenue < 100) AS ltv_below_100
