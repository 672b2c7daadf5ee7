-- Share of the users active in March 2025 who are active in each month.
WITH a AS (
    SELECT DISTINCT user_id,
           date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(event_timestamp) / 86400000000) AS INTEGER))
           AS m
    FROM product_events WHERE event_timestamp IS NOT NULL
), c AS (SELECT user_id FROM a WHERE m = DATE '2025-03-01')
SELECT CAST(m AS DATE) AS active_month, CAST(count(*) AS BIGINT) AS users,
       count(*) / (SELECT count(*) FROM c) AS rate,
       printf('%.2f%%', round(count(*) / (SELECT count(*) FROM c), 2) * 100) AS retention_rate
FROM a WHERE user_id IN (SELECT user_id FROM c)
GROUP BY m
