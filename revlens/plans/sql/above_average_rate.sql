-- Sales lines whose unit price beats the pooled price and the mean unit price.
WITH l AS (
    SELECT txn_id, prod_nbr, tot_sales, prod_qty, tot_sales / prod_qty AS unit_price
    FROM retail_txns WHERE prod_qty > 0
), t AS (
    SELECT sum(tot_sales) / sum(prod_qty) AS pooled, avg(unit_price) AS mean_price FROM l
)
SELECT txn_id, prod_nbr, unit_price,
       unit_price >= pooled AS at_or_above_pooled,
       CASE WHEN unit_price > pooled THEN unit_price END AS above_pooled_price,
       unit_price > mean_price AS above_mean
FROM l, t
