-- The 20 buyers with the highest purchase revenue.
SELECT user_pseudo_id, sum(ecommerce.purchase_revenue) AS revenue, CAST(count(*) AS BIGINT) AS purchases
FROM web_events WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
ORDER BY revenue DESC NULLS LAST, user_pseudo_id
LIMIT 20
