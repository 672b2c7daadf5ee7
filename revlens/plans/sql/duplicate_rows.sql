-- Every repeat of a joined sales row after its first occurrence.
WITH j AS (
    SELECT
        t.txn_date, DATE '1899-12-30' + CAST(t.txn_date AS INTEGER) AS sale_date, t.store_nbr, t.lylty_card_nbr,
        t.txn_id, t.prod_nbr, t.prod_name, t.prod_qty, t.tot_sales, c.lifestage, c.premium_customer
    FROM retail_txns t
    JOIN retail_customers c ON t.lylty_card_nbr = c.lylty_card_nbr
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY txn_date, store_nbr, lylty_card_nbr, txn_id, prod_nbr, prod_name, prod_qty, tot_sales,
                     lifestage, premium_customer
    ) AS copy_no
    FROM j
)
SELECT txn_date, sale_date, store_nbr, lylty_card_nbr, txn_id, prod_nbr, prod_name, prod_qty, tot_sales,
       lifestage, premium_customer
FROM numbered
WHERE copy_no > 1
