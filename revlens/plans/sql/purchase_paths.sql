-- Sequence of session sources up to each buyer's first purchase.
WITH rows AS (
    SELECT user_pseudo_id AS u, event_timestamp AS t, event_name,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s,
        nullif(regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '[?&]utm_source=([^&#]+)', 1), '') AS tag
    FROM web_events WHERE user_pseudo_id IS NOT NULL
), buyers AS (SELECT u, min(t) AS bought FROM rows WHERE event_name = 'purchase' GROUP BY u
), sessions AS (
    SELECT u, s, min(t) AS start, coalesce(first(tag ORDER BY t, tag) FILTER (tag IS NOT NULL), '(direct)') AS source
    FROM rows JOIN buyers USING (u) WHERE t <= bought AND s IS NOT NULL GROUP BY u, s
), paths AS (
    SELECT u, coalesce(string_agg(source, ' > ' ORDER BY start, s), '') AS path FROM buyers LEFT JOIN sessions USING (u) GROUP BY u
)
SELECT path, count(*) AS buyers, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM buyers) AS share FROM paths GROUP BY path
