-- Per session engagement and purchases, with their correlations on every row.
WITH e AS (
    SELECT user_pseudo_id, event_name,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
           list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value AS eng,
           list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
    FROM web_events
), s AS (
    SELECT user_pseudo_id, session_id,
           CAST(count(*) FILTER (WHERE eng.string_value = '1' OR eng.int_value = 1 OR eng.float_value = 1.0)
                AS BIGINT) AS engaged,
           CAST(sum(ms) AS BIGINT) AS engagement_time,
           CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases
    FROM e WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY ALL
), c AS (
    SELECT CASE WHEN stddev_samp(engaged) > 0 AND stddev_samp(purchases) > 0
                THEN round(corr(engaged, purchases), 3) END AS corr_engaged,
           (SELECT CASE WHEN stddev_samp(engagement_time) > 0 AND stddev_samp(purchases) > 0
                        THEN round(corr(engagement_time, purchases), 4) END
            FROM s WHERE engagement_time IS NOT NULL) AS corr_time
    FROM s
)
SELECT s.*, c.corr_engaged, c.corr_time FROM s, c
