-- Purchase revenue over all purchase events.
SELECT round(sum(ecommerce.purchase_revenue) / nullif(count(*), 0), 2) AS aov
FROM web_events WHERE event_name = 'purchase'
