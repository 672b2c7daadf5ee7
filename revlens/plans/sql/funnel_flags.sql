-- One row per item of each funnel event with 0/1 step flags.
WITH r AS (
    SELECT user_pseudo_id, event_name, unnest(items) AS it
    FROM web_events WHERE event_name IN ('select_item', 'view_item', 'add_to_cart', 'purchase')
)
SELECT user_pseudo_id, it.item_name AS item_name, event_name,
       CAST(event_name = 'select_item' AS INTEGER) AS select_item,
       CAST(event_name = 'view_item' AS INTEGER) AS view_item,
       CAST(event_name = 'add_to_cart' AS INTEGER) AS add_to_cart,
       CAST(event_name = 'purchase' AS INTEGER) AS purchase
FROM r
