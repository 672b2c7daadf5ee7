-- Monthly revenue per (user, game) with calendar neighbours and adjacent paid months.
-- The nearest earlier and later paid months are looked up with correlated subqueries.
WITH monthly AS (
    SELECT user_id, game_name,
           CAST(date_trunc('month', payment_date) AS DATE) AS current_month,
           CAST(sum(revenue_amount_usd) AS DECIMAL(28, 2)) AS revenue_amount
    FROM game_payments
    WHERE revenue_amount_usd IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT m.*,
           (SELECT max(o.current_month) FROM monthly o
            WHERE o.user_id = m.user_id AND o.game_name = m.game_name AND o.current_month < m.current_month)
               AS previous_month,
           (SELECT min(o.current_month) FROM monthly o
            WHERE o.user_id = m.user_id AND o.game_name = m.game_name AND o.current_month > m.current_month)
               AS next_month
    FROM monthly m
)
SELECT l.user_id, l.game_name, l.current_month, l.revenue_amount,
       CAST(l.current_month - INTERVAL 1 MONTH AS DATE) AS previous_calendar_month,
       CAST(l.current_month + INTERVAL 1 MONTH AS DATE) AS next_calendar_month,
       l.previous_month, l.next_month,
       p.revenue_amount AS previous_revenue_amount
FROM linked l
LEFT JOIN monthly p
    ON p.user_id = l.user_id AND p.game_name = l.game_name AND p.current_month = l.previous_month
