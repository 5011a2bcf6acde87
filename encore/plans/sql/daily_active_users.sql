-- Distinct listeners and plays per UTC date and level.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id, level, ts
    FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT CAST(epoch_ms(ts) AS DATE) AS date, level, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM p WHERE user_id IS NOT NULL GROUP BY 1, 2
