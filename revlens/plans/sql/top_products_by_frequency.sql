-- The 15 products on the most sales lines.
WITH tx AS (
    SELECT DISTINCT
        t.txn_date, DATE '1899-12-30' + CAST(t.txn_date AS INTEGER) AS sale_date, t.store_nbr, t.lylty_card_nbr,
        t.txn_id, t.prod_nbr, t.prod_name, t.prod_qty, t.tot_sales, c.lifestage, c.premium_customer
    FROM retail_txns t
    JOIN retail_customers c ON t.lylty_card_nbr = c.lylty_card_nbr
)
SELECT prod_name, count(*) AS transactions
FROM tx
GROUP BY prod_name
ORDER BY transactions DESC, prod_name
LIMIT 15
