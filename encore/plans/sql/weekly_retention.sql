-- Per Monday-start UTC week: listeners, and how many of them play again 1 to 4 weeks later.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
           CAST(epoch_ms(ts) AS DATE) AS d
    FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL
),
active AS (
    SELECT DISTINCT user_id, CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start
    FROM p WHERE user_id IS NOT NULL
)
SELECT a.week_start, count(*) AS listeners,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.week_start = a.week_start + 7)) AS retained_1,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.week_start = a.week_start + 14)) AS retained_2,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.week_start = a.week_start + 21)) AS retained_3,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.week_start = a.week_start + 28)) AS retained_4
FROM active a GROUP BY a.week_start
