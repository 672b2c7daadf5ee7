-- Per first-purchase week (Sunday start): lifetime in weeks, revenue per paying user, new buyers, LTV.
WITH e AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS d FROM web_events
), u AS (
    SELECT user_pseudo_id,
           min(d) - CAST(dayofweek(min(d)) AS INTEGER) AS first_week,
           max(d) - CAST(dayofweek(max(d)) AS INTEGER) AS last_week,
           sum(ecommerce.purchase_revenue) AS revenue
    FROM e WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
)
SELECT first_week,
       avg((last_week - first_week) / 7.0) AS lifetime_weeks,
       sum(revenue) / count(*) AS arppu,
       CAST(count(*) AS BIGINT) AS new_buyers,
       round(avg((last_week - first_week) / 7.0) * (sum(revenue) / count(*)), 2) AS ltv
FROM u GROUP BY first_week
