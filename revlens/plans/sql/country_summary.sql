-- Per country: purchase revenue, distinct sessions and purchase events.
WITH e AS (
    SELECT geo.country AS country, ecommerce.purchase_revenue AS rev, event_name, user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
    FROM web_events
)
SELECT country,
       coalesce(sum(rev), 0.0) AS total_revenue,
       CAST(count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL)
            AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases
FROM e GROUP BY country
