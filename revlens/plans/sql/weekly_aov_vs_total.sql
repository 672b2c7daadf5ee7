-- Each week's order value beside the overall order value.
WITH e AS (SELECT *, DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS d FROM web_events)
SELECT d - CAST(dayofweek(d) AS INTEGER) AS week,
       round(sum(ecommerce.purchase_revenue) / nullif(count(*) FILTER (WHERE event_name = 'purchase'), 0), 2)
       AS week_aov,
       (SELECT round(sum(ecommerce.purchase_revenue) / nullif(count(*), 0), 2)
        FROM web_events WHERE event_name = 'purchase') AS aov
FROM e GROUP BY 1
