WITH bought AS (
    SELECT DISTINCT lylty_card_nbr AS card, prod_nbr FROM retail_txns WHERE lylty_card_nbr IN (SELECT lylty_card_nbr FROM retail_customers)
), n AS (SELECT prod_nbr, count(*) AS cards FROM bought GROUP BY prod_nbr
), total AS (SELECT count(DISTINCT card) AS cards FROM bought
), pairs AS (
    SELECT a.prod_nbr, b.prod_nbr AS other_prod_nbr, count(*) AS cards_both
    FROM bought a JOIN bought b ON a.card = b.card AND a.prod_nbr <> b.prod_nbr GROUP BY ALL
)
SELECT prod_nbr, other_prod_nbr, cards_both, cards_both / total.cards AS support, cards_both / own.cards AS confidence,
    (cards_both / own.cards) / (other.cards / total.cards) AS lift
FROM pairs JOIN n own USING (prod_nbr) JOIN n other ON other.prod_nbr = other_prod_nbr, total
