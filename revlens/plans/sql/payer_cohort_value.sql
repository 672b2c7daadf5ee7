-- Revenue and payers kept per game, first-payment month and month since.
WITH payer AS (
    SELECT user_id, game_name, date_trunc('month', min(payment_date))::DATE AS cohort_month
    FROM game_payments WHERE revenue_amount_usd IS NOT NULL AND payment_date IS NOT NULL GROUP BY ALL
), cohort AS (
    SELECT game_name, cohort_month, count(*) AS cohort_payers FROM payer GROUP BY ALL
), calendar AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (
        SELECT max(payment_date) FROM game_payments WHERE revenue_amount_usd IS NOT NULL)) + 1)) AS k
    FROM cohort
), paid AS (
    SELECT c.game_name, c.cohort_month, date_diff('month', c.cohort_month, p.payment_date) AS k,
           p.user_id, p.revenue_amount_usd AS amount
    FROM payer c JOIN game_payments p
      ON c.user_id IS NOT DISTINCT FROM p.user_id AND c.game_name IS NOT DISTINCT FROM p.game_name
    WHERE p.revenue_amount_usd IS NOT NULL AND p.payment_date IS NOT NULL
), sums AS (
    SELECT c.game_name, c.cohort_month, c.k, c.cohort_payers,
           count(DISTINCT coalesce(p.user_id, '')) FILTER (p.k = c.k) AS active,
           coalesce(sum(p.amount) FILTER (p.k = c.k), 0) AS revenue,
           coalesce(sum(p.amount), 0) AS total,
           sum(p.amount) FILTER (p.k = 0) AS initial
    FROM calendar c JOIN paid p
      ON c.game_name IS NOT DISTINCT FROM p.game_name AND c.cohort_month = p.cohort_month AND p.k <= c.k
    GROUP BY ALL
)
SELECT game_name, cohort_month, k::INT AS month_number, cohort_payers, active AS active_payers,
       revenue::DECIMAL(28,2) AS revenue, total::DECIMAL(28,2) AS cumulative_revenue,
       total::DOUBLE / cohort_payers AS value_per_payer, active / cohort_payers AS payer_retention,
       revenue::DOUBLE / nullif(initial, 0)::DOUBLE AS revenue_retention
FROM sums
