-- Flat reporting extract of the funnel and session events.
SELECT make_timestamp(event_timestamp) AS event_ts, user_pseudo_id,
       CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_day,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
       event_name, geo.country AS country, device.category AS device_category,
       traffic_source.source AS source, traffic_source.medium AS medium, traffic_source.name AS campaign_name
FROM web_events
WHERE event_name IN ('session_start', 'view_item', 'add_to_cart', 'add_payment_info', 'add_shipping_info',
                     'purchase')
