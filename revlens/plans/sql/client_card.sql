-- Each user's purchases with a non-zero lifetime value, numbered in time order.
WITH p AS (
    SELECT user_pseudo_id, event_timestamp, event_name,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
           user_ltv.revenue AS ltv, ecommerce.purchase_revenue AS revenue,
           traffic_source.name AS campaign, traffic_source.source AS source,
           device.category AS device_category, geo.country AS country,
           user_first_touch_timestamp AS first_touch_timestamp
    FROM web_events
    WHERE event_name = 'purchase' AND user_ltv.revenue IS NOT NULL AND user_ltv.revenue <> 0
      AND user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id,
       row_number() OVER (
           PARTITION BY user_pseudo_id
           ORDER BY event_timestamp NULLS FIRST, event_name NULLS FIRST, session_id NULLS FIRST, ltv NULLS FIRST,
                    revenue NULLS FIRST, campaign NULLS FIRST, source NULLS FIRST, device_category NULLS FIRST,
                    country NULLS FIRST, first_touch_timestamp NULLS FIRST
       ) AS purchase_no,
       DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS purchase_date,
       strftime(make_timestamp(event_timestamp), '%H:%M:%S') AS purchase_time,
       event_name, session_id,
       DATE '1970-01-01' + CAST(floor(first_touch_timestamp / 86400000000) AS INTEGER) AS first_touch_date,
       device_category, country, ltv, revenue, campaign, source
FROM p
