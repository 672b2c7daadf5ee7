-- Three largest payments per game among games with more than three payments at or above the mean.
-- Qualifying amounts are gathered per game, sorted and sliced; no window functions.
WITH means AS (
    SELECT game_name, avg(revenue_amount_usd) AS mean_amount
    FROM game_payments
    WHERE revenue_amount_usd IS NOT NULL
    GROUP BY game_name
), qualifying AS (
    SELECT p.game_name, list(p.revenue_amount_usd) AS amounts
    FROM game_payments p
    JOIN means m ON m.game_name = p.game_name
    WHERE p.revenue_amount_usd >= m.mean_amount
    GROUP BY p.game_name
    HAVING count(*) > 3
)
SELECT game_name, unnest(list_slice(list_reverse_sort(amounts), 1, 3)) AS revenue_amount_usd
FROM qualifying
