-- Per day and channel: sessions, users, funnel events and each per 100 users.
WITH e AS (
    SELECT DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS event_day,
           traffic_source.source AS source, traffic_source.medium AS medium, traffic_source.name AS campaign_name,
           user_pseudo_id, event_name,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
    FROM web_events
), g AS (
    SELECT event_day, source, medium, campaign_name,
           count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL)
           AS user_sessions_count,
           count(DISTINCT user_pseudo_id) AS users_count,
           count(*) FILTER (WHERE event_name = 'add_to_cart') AS visit_to_cart,
           count(*) FILTER (WHERE event_name = 'add_payment_info') AS visit_to_checkout,
           count(*) FILTER (WHERE event_name = 'purchase') AS visit_to_purchase
    FROM e GROUP BY ALL
)
SELECT event_day, source, medium, campaign_name,
       CAST(user_sessions_count AS BIGINT) AS user_sessions_count, CAST(users_count AS BIGINT) AS users_count,
       CAST(visit_to_cart AS BIGINT) AS visit_to_cart, CAST(visit_to_checkout AS BIGINT) AS visit_to_checkout,
       CAST(visit_to_purchase AS BIGINT) AS visit_to_purchase,
       round(100.0 * visit_to_cart / nullif(users_count, 0), 2) AS conv_cart,
       round(100.0 * visit_to_checkout / nullif(users_count, 0), 2) AS conv_checkout,
       round(100.0 * visit_to_purchase / nullif(users_count, 0), 2) AS conv_purchase
FROM g
