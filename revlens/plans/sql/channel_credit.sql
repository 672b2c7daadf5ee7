-- Each purchase pairs with every session of its user that began up to 720 hours before.
WITH rows AS (
    SELECT row_number() OVER () AS id, user_pseudo_id AS u, event_timestamp AS t, event_name, coalesce(ecommerce.purchase_revenue, 0) AS revenue,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s,
        nullif(regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '[?&]utm_source=([^&#]+)', 1), '') AS tag
    FROM web_events WHERE user_pseudo_id IS NOT NULL
), sessions AS (
    SELECT u, s, min(t) AS start, coalesce(first(tag ORDER BY t, tag) FILTER (tag IS NOT NULL), '(direct)') AS source
    FROM rows WHERE s IS NOT NULL GROUP BY u, s
), touches AS (
    SELECT id, revenue, coalesce(source, '(direct)') AS source, 1.0::DOUBLE / count(*) OVER (PARTITION BY id) AS part,
        row_number() OVER (PARTITION BY id ORDER BY start DESC, sessions.s DESC) = 1 AS latest
    FROM (SELECT * FROM rows WHERE event_name = 'purchase') p
    LEFT JOIN sessions ON p.u = sessions.u AND start BETWEEN t - 720 * 3600000000 AND t
)
SELECT source, sum(part)::DOUBLE AS purchases, sum(part * revenue)::DOUBLE AS revenue, coalesce(sum(revenue) FILTER (latest), 0)::DOUBLE AS last_touch_revenue
FROM touches GROUP BY source
