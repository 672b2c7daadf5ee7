-- The weekly revenue, conversion, order value and item measures joined on week.
WITH e AS (
    SELECT row_number() OVER () AS rid, *,
           DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS d,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
    FROM web_events
), q AS (SELECT rid, sum(it.quantity) AS qty FROM (SELECT rid, unnest(items) AS it FROM e) GROUP BY rid),
w AS (
    SELECT d - CAST(dayofweek(d) AS INTEGER) AS week,
           coalesce(sum(ecommerce.purchase_revenue), 0.0) AS total_revenue,
           CAST(count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL)
                AS BIGINT) AS sessions,
           CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases,
           round(sum(ecommerce.purchase_revenue) / nullif(count(*) FILTER (WHERE event_name = 'purchase'), 0), 2)
           AS week_aov,
           CAST(count(DISTINCT user_pseudo_id) FILTER (WHERE len(items) > 0) AS BIGINT) AS item_users,
           CAST(sum(qty) FILTER (WHERE len(items) > 0) AS BIGINT) AS item_quantity
    FROM e LEFT JOIN q USING (rid) GROUP BY 1
)
SELECT week, total_revenue, sessions, purchases,
       round(100.0 * purchases / nullif(sessions, 0), 1) AS cvr,
       week_aov,
       (SELECT round(sum(ecommerce.purchase_revenue) / nullif(count(*), 0), 2)
        FROM web_events WHERE event_name = 'purchase') AS aov,
       item_users, item_quantity
FROM w
