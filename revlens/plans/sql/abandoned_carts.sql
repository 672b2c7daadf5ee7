-- Added items without a purchase of the same item at that time or later.
WITH items AS (
    SELECT user_pseudo_id, event_name, event_timestamp, unnest(items, recursive := false) AS i
    FROM web_events WHERE user_pseudo_id IS NOT NULL AND event_name IN ('add_to_cart', 'purchase')
), added AS (
    SELECT *, i.item_name AS item_name, max(event_timestamp) FILTER (event_name = 'purchase') OVER (PARTITION BY user_pseudo_id, i.item_name) AS closed
    FROM items WHERE i.item_name IS NOT NULL
)
SELECT user_pseudo_id, item_name, make_timestamp(max(event_timestamp)) AS last_added_at,
    coalesce(sum(i.quantity), 0)::BIGINT AS quantity, coalesce(sum(i.quantity * i.price), 0)::DOUBLE AS cart_value
FROM added WHERE event_name = 'add_to_cart' AND (closed IS NULL OR event_timestamp > closed)
GROUP BY user_pseudo_id, item_name
