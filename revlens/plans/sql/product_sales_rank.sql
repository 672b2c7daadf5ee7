-- Best and worst 15 products by total sales.
WITH tx AS (
    SELECT DISTINCT
        t.txn_date, DATE '1899-12-30' + CAST(t.txn_date AS INTEGER) AS sale_date, t.store_nbr, t.lylty_card_nbr,
        t.txn_id, t.prod_nbr, t.prod_name, t.prod_qty, t.tot_sales, c.lifestage, c.premium_customer
    FROM retail_txns t
    JOIN retail_customers c ON t.lylty_card_nbr = c.lylty_card_nbr
)
, p AS (SELECT prod_name, CAST(sum(CAST(tot_sales AS DECIMAL(38,6))) AS DOUBLE) AS sales FROM tx GROUP BY prod_name),
r AS (
    SELECT prod_name, sales,
           row_number() OVER (ORDER BY sales DESC, prod_name) AS best_pos,
           row_number() OVER (ORDER BY sales ASC, prod_name) AS worst_pos
    FROM p
)
SELECT 'best' AS ranking, CAST(best_pos AS INTEGER) AS position, prod_name, sales FROM r WHERE best_pos <= 15
UNION ALL
SELECT 'worst' AS ranking, CAST(worst_pos AS INTEGER) AS position, prod_name, sales FROM r WHERE worst_pos <= 15
