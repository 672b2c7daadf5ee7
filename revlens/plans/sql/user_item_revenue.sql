-- Per buyer: item quantity, event revenue counted once per event, and quantity times price.
WITH p AS (
    SELECT row_number() OVER () AS rid, user_pseudo_id, ecommerce.purchase_revenue AS rev, items
    FROM web_events
    WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND len(items) > 0
), i AS (
    SELECT rid, sum(it.quantity) AS q, sum(it.quantity * it.price) AS ir
    FROM (SELECT rid, unnest(items) AS it FROM p) GROUP BY rid
)
SELECT user_pseudo_id, CAST(sum(q) AS BIGINT) AS quantity, sum(rev) AS purchase_revenue,
       CAST(sum(ir) AS DOUBLE) AS item_revenue
FROM p JOIN i USING (rid)
GROUP BY user_pseudo_id
