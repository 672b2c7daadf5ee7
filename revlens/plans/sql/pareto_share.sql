-- Share of purchase revenue earned by the top fifth of buyers, ties at the cut included.
WITH b AS (
    SELECT user_pseudo_id, sum(ecommerce.purchase_revenue_in_usd) AS revenue
    FROM web_events WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
), s AS (
    SELECT count(*) AS n, sum(revenue) AS total, CAST(round(count(*) / 5) AS BIGINT) AS k FROM b
), ranked AS (
    SELECT revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST) AS pos FROM b
), cut AS (
    SELECT max(revenue) AS r FROM ranked, s WHERE pos = s.k
)
SELECT CASE WHEN cut.r IS NULL THEN NULL
            ELSE round(100.0 * coalesce((SELECT sum(revenue) FROM b WHERE revenue >= cut.r), 0)
                       / nullif(s.total, 0), 2) END AS top_share
FROM s, cut
WHERE s.k >= 1
