-- All sales lines of the loyalty card with the highest total sales.
WITH tx AS (
    SELECT DISTINCT
        t.txn_date, DATE '1899-12-30' + CAST(t.txn_date AS INTEGER) AS sale_date, t.store_nbr, t.lylty_card_nbr,
        t.txn_id, t.prod_nbr, t.prod_name, t.prod_qty, t.tot_sales, c.lifestage, c.premium_customer
    FROM retail_txns t
    JOIN retail_customers c ON t.lylty_card_nbr = c.lylty_card_nbr
)
, top_card AS (
    SELECT lylty_card_nbr FROM tx GROUP BY lylty_card_nbr ORDER BY CAST(sum(CAST(tot_sales AS DECIMAL(38,6))) AS DOUBLE) DESC, lylty_card_nbr LIMIT 1
)
SELECT tx.* FROM tx JOIN top_card USING (lylty_card_nbr)
