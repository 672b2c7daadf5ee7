WITH tx AS (
    SELECT DISTINCT t.*, lifestage, premium_customer, date_trunc('month', DATE '1899-12-30' + txn_date::INT)::DATE AS month
    FROM retail_txns t JOIN retail_customers USING (lylty_card_nbr)
), grid AS (
    SELECT store_nbr, unnest(generate_series((SELECT min(month) FROM tx), (SELECT max(month) FROM tx), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT store_nbr FROM tx)
), sales AS (
    SELECT store_nbr, month, coalesce(sum(tot_sales::DECIMAL(20, 6)), 0)::DOUBLE AS s FROM grid LEFT JOIN tx USING (store_nbr, month) GROUP BY ALL
), varied AS (SELECT store_nbr, sum(s) AS total FROM sales GROUP BY store_nbr HAVING max(s) > min(s)
), pairs AS (
    SELECT a.store_nbr, b.store_nbr AS control_store_nbr, round(corr(a.s, b.s), 4) AS correlation
    FROM sales a JOIN sales b ON a.month = b.month AND a.store_nbr <> b.store_nbr
    WHERE a.store_nbr IN (SELECT store_nbr FROM varied) AND b.store_nbr IN (SELECT store_nbr FROM varied) GROUP BY ALL
)
SELECT store_nbr, control_store_nbr, correlation, CASE WHEN own.total <> 0 THEN other.total / own.total END AS sales_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY store_nbr ORDER BY correlation DESC, control_store_nbr) AS place FROM pairs)
JOIN varied own USING (store_nbr) JOIN varied other ON other.store_nbr = control_store_nbr
WHERE place = 1
