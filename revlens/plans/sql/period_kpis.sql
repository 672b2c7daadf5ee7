-- Monthly e-commerce KPIs with a total row.
WITH e AS (
    SELECT *, date_trunc('month', DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER)) AS month
    FROM web_events
), u AS (
    SELECT month, user_pseudo_id,
           count(*) FILTER (WHERE event_name = 'purchase' AND event_value_in_usd IS NOT NULL) AS valued,
           count(*) FILTER (WHERE event_name = 'purchase') AS purchases
    FROM e GROUP BY ALL
), b AS (
    SELECT month,
           count(*) FILTER (WHERE user_pseudo_id IS NOT NULL AND purchases > 0) AS buyers,
           count(*) FILTER (WHERE user_pseudo_id IS NOT NULL AND purchases > 0 AND valued > 1) AS repeaters
    FROM u GROUP BY ALL
), m AS (
    SELECT month,
           sum(event_value_in_usd) FILTER (WHERE event_name = 'purchase') AS revenue,
           count(*) FILTER (WHERE event_name = 'session_start') AS session_start,
           count(*) FILTER (WHERE event_name = 'view_item') AS view_item,
           count(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_cart,
           count(*) FILTER (WHERE event_name = 'purchase') AS purchase,
           avg(event_value_in_usd) FILTER (WHERE event_name = 'purchase') AS aov_raw,
           avg(user_ltv.revenue) FILTER (WHERE event_name = 'purchase') AS ltv_raw
    FROM e GROUP BY ALL
    HAVING count(*) FILTER (WHERE event_name = 'purchase') > 0
), r AS (
    SELECT strftime(m.month, '%Y-%m-%d') AS period,
           CAST(revenue AS DOUBLE) AS revenue,
           CAST(session_start AS BIGINT) AS session_start, CAST(view_item AS BIGINT) AS view_item,
           CAST(add_to_cart AS BIGINT) AS add_to_cart, CAST(purchase AS BIGINT) AS purchase,
           round(100.0 * purchase / nullif(session_start, 0), 2) AS conv_rate,
           round(aov_raw, 0) AS aov,
           round(100.0 * repeaters / nullif(buyers, 0), 2) AS repeat_rate,
           round(100.0 * (add_to_cart - purchase) / nullif(add_to_cart, 0), 2) AS cart_abandonment,
           round(ltv_raw, 2) AS ltv
    FROM m JOIN b USING (month)
)
SELECT * FROM r
UNION ALL
SELECT 'total', sum(revenue), CAST(sum(session_start) AS BIGINT), CAST(sum(view_item) AS BIGINT),
       CAST(sum(add_to_cart) AS BIGINT), CAST(sum(purchase) AS BIGINT),
       round(avg(conv_rate), 2), avg(aov), round(avg(repeat_rate), 2), round(avg(cart_abandonment), 2),
       round(avg(ltv), 2)
FROM r
