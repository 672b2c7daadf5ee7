-- Rolling mean of daily payment counts over the current and two previous payment days.
-- Each payment day is paired with the earlier days of its user; a pair is in the frame when
-- at most two other payment days lie between them.
WITH daily AS (
    SELECT user_id, payment_date, count(*) AS payments
    FROM game_payments
    GROUP BY ALL
), framed AS (
    SELECT cur.user_id, cur.payment_date, cur.payments, past.payments AS past_payments,
           (SELECT count(*) FROM daily mid
            WHERE mid.user_id = cur.user_id
              AND mid.payment_date > past.payment_date AND mid.payment_date <= cur.payment_date) AS days_back
    FROM daily cur
    JOIN daily past ON past.user_id = cur.user_id AND past.payment_date <= cur.payment_date
)
SELECT user_id, payment_date, CAST(payments AS BIGINT) AS payments, round(avg(past_payments), 2) AS rolling_avg
FROM framed
WHERE days_back <= 2
GROUP BY user_id, payment_date, payments
