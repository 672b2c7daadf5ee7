-- Median of all whole numbers written in the comma-separated weekly play hours.
WITH pieces AS (
    SELECT trim(unnest(string_split(weekly_play_hours, ','))) AS piece
    FROM game_users
    WHERE weekly_play_hours IS NOT NULL
), nums AS (
    SELECT CAST(piece AS DECIMAL(38, 0)) AS v
    FROM pieces
    WHERE regexp_full_match(piece, '[0-9]+')
)
SELECT CAST(count(v) AS BIGINT) AS numbers, CAST(median(v) AS DOUBLE) AS median
FROM nums
