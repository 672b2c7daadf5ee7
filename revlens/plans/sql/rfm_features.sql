-- Recency, frequency and monetary features per repeat buyer.
WITH e AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS d FROM web_events
), latest AS (SELECT max(d) AS as_of FROM e)
SELECT user_pseudo_id,
       CAST(count(event_value_in_usd) AS BIGINT) AS frequency,
       CAST((SELECT as_of FROM latest) - max(d) AS INTEGER) AS days_since_last_purchase,
       CAST((SELECT as_of FROM latest) - min(d) AS INTEGER) AS days_since_first_purchase,
       round(avg(event_value_in_usd), 1) AS avg_value,
       sum(event_value_in_usd) AS revenue
FROM e
WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
HAVING count(event_value_in_usd) >= 2
