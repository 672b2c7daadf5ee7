-- Rows written per table by the retail sales report.
WITH tx AS (
    SELECT DISTINCT
        t.txn_date, DATE '1899-12-30' + CAST(t.txn_date AS INTEGER) AS sale_date, t.store_nbr, t.lylty_card_nbr,
        t.txn_id, t.prod_nbr, t.prod_name, t.prod_qty, t.tot_sales, c.lifestage, c.premium_customer
    FROM retail_txns t
    JOIN retail_customers c ON t.lylty_card_nbr = c.lylty_card_nbr
)
SELECT 'largest_transactions' AS output, CAST(least(15, (SELECT count(*) FROM tx)) AS BIGINT) AS rows
UNION ALL SELECT 'sales_by_segment',
    (SELECT count(DISTINCT premium_customer) + count(DISTINCT lifestage) FROM tx)
UNION ALL SELECT 'top_products_by_frequency', CAST(least(15, (SELECT count(DISTINCT prod_name) FROM tx)) AS BIGINT)
UNION ALL SELECT 'product_sales_rank', CAST(2 * least(15, (SELECT count(DISTINCT prod_name) FROM tx)) AS BIGINT)
UNION ALL SELECT 'top_customers', CAST(least(10, (SELECT count(DISTINCT lylty_card_nbr) FROM tx)) AS BIGINT)
UNION ALL SELECT 'store_sales_rank', (SELECT count(DISTINCT store_nbr) FROM tx)
UNION ALL SELECT 'daily_sales', (SELECT count(DISTINCT sale_date) FROM tx)
UNION ALL SELECT 'monthly_seasonality', (SELECT count(DISTINCT month(sale_date)) FROM tx)
