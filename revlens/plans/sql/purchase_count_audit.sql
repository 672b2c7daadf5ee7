-- Purchases counted four ways.
SELECT 'event_value_in_usd' AS type, CAST(count(event_value_in_usd) AS BIGINT) AS count FROM web_events
UNION ALL
SELECT 'ecommerce.purchase_revenue', CAST(count(ecommerce.purchase_revenue) AS BIGINT) FROM web_events
UNION ALL
SELECT 'ecommerce.purchase_revenue_event_purchase', CAST(count(ecommerce.purchase_revenue) AS BIGINT)
FROM web_events WHERE event_name = 'purchase'
UNION ALL
SELECT 'user_ltv.revenue', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT user_ltv.revenue AS ltv,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
    FROM web_events
    WHERE user_ltv.revenue IS NOT NULL AND user_ltv.revenue <> 0
) WHERE sid IS NOT NULL
