-- Per week over events with items: users, purchase events, revenue and item quantity.
WITH e AS (
    SELECT row_number() OVER () AS rid, *,
           DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS d
    FROM web_events WHERE len(items) > 0
), q AS (SELECT rid, sum(it.quantity) AS qty FROM (SELECT rid, unnest(items) AS it FROM e) GROUP BY rid)
SELECT d - CAST(dayofweek(d) AS INTEGER) AS week,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases,
       coalesce(sum(ecommerce.purchase_revenue), 0.0) AS revenue,
       CAST(sum(qty) AS BIGINT) AS item_quantity
FROM e JOIN q USING (rid) GROUP BY 1
