WITH tx AS (
    SELECT DISTINCT t.*, lifestage, premium_customer, date_trunc('month', DATE '1899-12-30' + txn_date::INT)::DATE AS month
    FROM retail_txns t JOIN retail_customers USING (lylty_card_nbr)
), grid AS (
    SELECT store_nbr, unnest(generate_series((SELECT min(month) FROM tx), (SELECT max(month) FROM tx), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT store_nbr FROM tx)
), m AS (
    SELECT store_nbr, month, round(coalesce(sum(tot_sales::DECIMAL(20, 6)), 0), 2)::DOUBLE AS s, count(DISTINCT lylty_card_nbr)::DOUBLE AS c, coalesce(sum(prod_qty), 0)::DOUBLE AS q
    FROM grid LEFT JOIN tx USING (store_nbr, month) GROUP BY ALL
), w AS (
    SELECT *, lag(s) OVER v AS ps, lag(c) OVER v AS pc, lag(q) OVER v AS pq FROM m WINDOW v AS (PARTITION BY store_nbr ORDER BY month)
), l AS (
    SELECT *, round(s - ps, 2) AS change, s > 0 AND ps > 0 AND q > 0 AND pq > 0 AS sold FROM w WHERE ps IS NOT NULL AND (c > 0 OR pc > 0)
), k AS (SELECT *, CASE WHEN sold THEN CASE WHEN change = 0 THEN s ELSE change / ln(s / ps) END END AS weight FROM l)
SELECT store_nbr, month, s AS sales, ps AS previous_sales, change,
    CASE WHEN sold THEN round(weight * ln(c / pc), 2) END AS customers_effect,
    CASE WHEN sold THEN round(weight * ln((q / c) / (pq / pc)), 2) END AS volume_effect,
    CASE WHEN sold THEN round(weight * ln((s / q) / (ps / pq)), 2) END AS price_effect
FROM k
