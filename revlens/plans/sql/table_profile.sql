-- Profile of the numeric columns of the sales-line table.
WITH v AS (
    SELECT 'txn_date' AS "column", CAST(txn_date AS DOUBLE) AS value FROM retail_txns
    UNION ALL
    SELECT 'store_nbr' AS "column", CAST(store_nbr AS DOUBLE) AS value FROM retail_txns
    UNION ALL
    SELECT 'lylty_card_nbr' AS "column", CAST(lylty_card_nbr AS DOUBLE) AS value FROM retail_txns
    UNION ALL
    SELECT 'txn_id' AS "column", CAST(txn_id AS DOUBLE) AS value FROM retail_txns
    UNION ALL
    SELECT 'prod_nbr' AS "column", CAST(prod_nbr AS DOUBLE) AS value FROM retail_txns
    UNION ALL
    SELECT 'prod_qty' AS "column", CAST(prod_qty AS DOUBLE) AS value FROM retail_txns
    UNION ALL
    SELECT 'tot_sales' AS "column", CAST(tot_sales AS DOUBLE) AS value FROM retail_txns
)
SELECT "column",
       (SELECT count(*) FROM retail_txns) AS n_rows,
       CAST(8 AS INTEGER) AS n_columns,
       count(value) AS count,
       avg(value) AS mean,
       stddev_samp(value) AS std,
       min(value) AS min,
       quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM v
GROUP BY "column"
