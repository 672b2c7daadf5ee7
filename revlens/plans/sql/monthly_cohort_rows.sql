-- Activity of profiled users with month, first active month and calendar-month offset.
-- Each row is joined to its user's first month, taken from a grouped minimum.
WITH a AS (
    SELECT user_id,
           CAST(date_trunc('month', DATE '1970-01-01'
                + CAST(floor(epoch_us(event_timestamp) / 86400000000) AS INTEGER)) AS DATE) AS active_month
    FROM product_events
    WHERE event_timestamp IS NOT NULL AND user_id IN (SELECT user_id FROM game_users)
), firsts AS (
    SELECT user_id, min(active_month) AS first_active_month FROM a GROUP BY user_id
)
SELECT a.user_id, a.active_month, f.first_active_month,
       CAST(datediff('month', f.first_active_month, a.active_month) AS INTEGER) AS month_number
FROM a JOIN firsts f USING (user_id)
