-- First-to-last payment span per (user, game).
WITH s AS (
    SELECT user_id, game_name, min(payment_date) AS first_payment, max(payment_date) AS last_payment
    FROM game_payments
    GROUP BY ALL
)
SELECT user_id, game_name, first_payment, last_payment,
       CAST(last_payment - first_payment AS INTEGER) AS total_days,
       CAST(CASE WHEN day(last_payment) - day(first_payment) < 0
                 THEN day(last_payment) - day(first_payment) + day(last_day(first_payment))
                 ELSE day(last_payment) - day(first_payment) END AS INTEGER) AS days_after_months
FROM s
