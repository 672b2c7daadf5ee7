-- Purchase revenue per Sunday-start week over all events.
WITH e AS (SELECT *, DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS d FROM web_events)
SELECT d - CAST(dayofweek(d) AS INTEGER) AS week, coalesce(sum(ecommerce.purchase_revenue), 0.0) AS total_revenue
FROM e GROUP BY 1
