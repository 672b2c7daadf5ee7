-- A dense sequential id for every sales line in a stated order.
SELECT row_number() OVER (
           ORDER BY txn_date, store_nbr, txn_id, prod_nbr, prod_qty, tot_sales, lylty_card_nbr, prod_name
       ) AS row_id,
       txn_date, store_nbr, lylty_card_nbr, txn_id, prod_nbr, prod_name, prod_qty, tot_sales
FROM retail_txns
