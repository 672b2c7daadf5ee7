-- Loyalty card keys on each side of the sales-to-customer join and their overlap.
WITH t AS (SELECT DISTINCT lylty_card_nbr AS k FROM retail_txns WHERE lylty_card_nbr IS NOT NULL),
c AS (SELECT DISTINCT lylty_card_nbr AS k FROM retail_customers WHERE lylty_card_nbr IS NOT NULL)
SELECT (SELECT count(*) FROM t) AS txn_cards,
       (SELECT count(*) FROM c) AS customer_cards,
       (SELECT count(*) FROM t JOIN c USING (k)) AS both,
       (SELECT count(*) FROM t WHERE k NOT IN (SELECT k FROM c)) AS txn_only,
       (SELECT count(*) FROM c WHERE k NOT IN (SELECT k FROM t)) AS customer_only
