-- Distinct non-NULL values in each column of the sales-line table.
SELECT 'txn_date' AS "column", count(DISTINCT txn_date) AS "distinct" FROM retail_txns
UNION ALL
SELECT 'store_nbr' AS "column", count(DISTINCT store_nbr) AS "distinct" FROM retail_txns
UNION ALL
SELECT 'lylty_card_nbr' AS "column", count(DISTINCT lylty_card_nbr) AS "distinct" FROM retail_txns
UNION ALL
SELECT 'txn_id' AS "column", count(DISTINCT txn_id) AS "distinct" FROM retail_txns
UNION ALL
SELECT 'prod_nbr' AS "column", count(DISTINCT prod_nbr) AS "distinct" FROM retail_txns
UNION ALL
SELECT 'prod_name' AS "column", count(DISTINCT prod_name) AS "distinct" FROM retail_txns
UNION ALL
SELECT 'prod_qty' AS "column", count(DISTINCT prod_qty) AS "distinct" FROM retail_txns
UNION ALL
SELECT 'tot_sales' AS "column", count(DISTINCT tot_sales) AS "distinct" FROM retail_txns
