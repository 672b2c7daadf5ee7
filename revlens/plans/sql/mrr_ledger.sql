-- Monthly recurring-revenue movement ledger with user attributes.
-- Neighbouring months come from self-joins on the calendar month, not from windows.
WITH paid AS (
    -- One row per (user, game, calendar month) with revenue.
    SELECT user_id, game_name, CAST(date_trunc('month', payment_date) AS DATE) AS month,
           sum(revenue_amount_usd) AS amount
    FROM game_payments
    WHERE revenue_amount_usd IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    -- Each paid month beside the amount of the calendar month before it (NULL when unpaid),
    -- whether any earlier month was paid, and whether the calendar month after it is paid.
    SELECT p.user_id, p.game_name, p.month, p.amount,
           before.amount AS amount_month_before,
           EXISTS (
               SELECT 1 FROM paid e
               WHERE e.user_id = p.user_id AND e.game_name = p.game_name AND e.month < p.month
           ) AS paid_earlier,
           after.month IS NOT NULL AS paid_month_after
    FROM paid p
    LEFT JOIN paid before
        ON before.user_id = p.user_id AND before.game_name = p.game_name
       AND before.month = CAST(p.month - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN paid after
        ON after.user_id = p.user_id AND after.game_name = p.game_name
       AND after.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)
), entries AS (
    -- Every movement a paid month implies; absent movements are NULL and dropped below.
    SELECT user_id, game_name, unnest([
        {'at': month, 'kind': 'MRR', 'value': amount},
        CASE WHEN NOT paid_earlier THEN {'at': month, 'kind': 'New MRR', 'value': amount} END,
        CASE WHEN NOT paid_month_after
             THEN {'at': CAST(month + INTERVAL 1 MONTH AS DATE), 'kind': 'Churned revenue', 'value': -amount} END,
        CASE WHEN paid_earlier AND amount_month_before IS NULL
             THEN {'at': month, 'kind': 'back_from_churn_revenue', 'value': amount} END,
        CASE WHEN amount_month_before > amount
             THEN {'at': month, 'kind': 'Contraction MRR', 'value': amount - amount_month_before} END,
        CASE WHEN amount_month_before < amount
             THEN {'at': month, 'kind': 'Expansion MRR', 'value': amount - amount_month_before} END
    ]) AS e
    FROM neighbours
), ledger AS (
    SELECT e.at AS current_month, user_id, game_name, e.value AS revenue_amount, e.kind AS revenue_type
    FROM entries
    WHERE e IS NOT NULL
)
SELECT l.current_month, l.user_id, l.game_name,
       CAST(l.revenue_amount AS DECIMAL(28, 2)) AS revenue_amount, l.revenue_type,
       u.language, u.has_older_device_model, u.age
FROM ledger l
LEFT JOIN game_users u ON l.user_id = u.user_id
