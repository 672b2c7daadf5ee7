-- The latest 20 purchases of the top buyer by revenue (ties by id).
WITH top AS (
    SELECT user_pseudo_id FROM web_events
    WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
    ORDER BY sum(ecommerce.purchase_revenue) DESC NULLS LAST, user_pseudo_id
    LIMIT 1
)
SELECT * FROM web_events
WHERE event_name = 'purchase' AND user_pseudo_id = (SELECT user_pseudo_id FROM top)
ORDER BY event_timestamp DESC
LIMIT 20
