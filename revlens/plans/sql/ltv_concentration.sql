-- Concentration of buyer lifetime value over 100 tiles.
WITH b AS (
    SELECT user_pseudo_id, max(user_ltv.revenue) AS ltv
    FROM web_events WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
    HAVING max(user_ltv.revenue) IS NOT NULL
), t AS (
    SELECT ltv, ntile(100) OVER (ORDER BY ltv DESC) AS tile,
           row_number() OVER (ORDER BY ltv ASC) AS pos, count(*) OVER () AS n
    FROM b
)
SELECT CAST(sum(ltv) FILTER (WHERE tile <= 20) AS DOUBLE) AS top20_sum,
       CAST(sum(ltv) FILTER (WHERE tile > 20) AS DOUBLE) AS rest_sum,
       CAST(avg(ltv) AS DOUBLE) AS mean_ltv,
       CAST(avg(ltv) FILTER (WHERE tile = 50) AS DOUBLE) AS tile_50_mean,
       CAST(max(ltv) FILTER (WHERE pos = round(n / 2)) AS DOUBLE) AS lower_median
FROM t
