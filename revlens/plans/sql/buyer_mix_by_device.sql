-- Shares of all buyers and of all never-buyers per device category.
WITH e AS (SELECT * FROM web_events WHERE user_pseudo_id IS NOT NULL),
ever AS (SELECT DISTINCT user_pseudo_id FROM e WHERE event_name = 'purchase'),
b AS (
    SELECT device.category AS category, count(DISTINCT user_pseudo_id) AS buyers
    FROM e WHERE event_name = 'purchase' GROUP BY 1
), nb AS (
    SELECT device.category AS category, count(DISTINCT user_pseudo_id) AS non_buyers
    FROM e WHERE user_pseudo_id NOT IN (SELECT user_pseudo_id FROM ever) GROUP BY 1
), tot AS (SELECT (SELECT sum(buyers) FROM b) AS tb, (SELECT sum(non_buyers) FROM nb) AS tn)
SELECT b.category, round(100.0 * buyers / tb, 2) AS buyers_pct, round(100.0 * non_buyers / tn, 2) AS non_buyers_pct
FROM b JOIN nb ON b.category = nb.category, tot
