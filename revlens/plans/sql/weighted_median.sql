-- Median pack quantity per sales line, rounded to 1 decimal.
SELECT count(prod_qty) AS n, round(median(prod_qty), 1) AS median FROM retail_txns
