-- Stores with total sales, rank from the top and rank from the bottom.
WITH tx AS (
    SELECT DISTINCT
        t.txn_date, DATE '1899-12-30' + CAST(t.txn_date AS INTEGER) AS sale_date, t.store_nbr, t.lylty_card_nbr,
        t.txn_id, t.prod_nbr, t.prod_name, t.prod_qty, t.tot_sales, c.lifestage, c.premium_customer
    FROM retail_txns t
    JOIN retail_customers c ON t.lylty_card_nbr = c.lylty_card_nbr
)
, s AS (SELECT store_nbr, CAST(sum(CAST(tot_sales AS DECIMAL(38,6))) AS DOUBLE) AS sales FROM tx GROUP BY store_nbr)
SELECT store_nbr, sales,
       CAST(row_number() OVER (ORDER BY sales DESC, store_nbr) AS INTEGER) AS rank,
       CAST(row_number() OVER (ORDER BY sales ASC, store_nbr) AS INTEGER) AS rank_low
FROM s
