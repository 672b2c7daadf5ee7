WITH rows AS (
    SELECT user_pseudo_id, event_name, event_timestamp,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
        list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement,
        list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page,
        CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue END AS revenue
    FROM web_events
)
SELECT user_pseudo_id, session_id,
    make_timestamp(min(event_timestamp)) AS started_at,
    make_timestamp(max(event_timestamp)) AS ended_at,
    count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    coalesce(sum(engagement), 0)::BIGINT AS engagement_msec,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    first(page ORDER BY event_timestamp, page) FILTER (page IS NOT NULL) AS landing_page,
    first(page ORDER BY event_timestamp DESC, page) FILTER (page IS NOT NULL) AS exit_page
FROM rows
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
