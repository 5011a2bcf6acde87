-- Level history as intervals: one row per maximal run of equal levels per user.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
           level, ts, file_path, line_no
    FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL AND level IS NOT NULL
),
v AS (
    SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no) AS prev
    FROM p WHERE user_id IS NOT NULL
),
r AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no ROWS UNBOUNDED PRECEDING) AS run_no
    FROM v
),
runs AS (
    SELECT user_id, run_no, min(level) AS level, min(epoch_ms(ts)) AS valid_from, count(*) AS plays
    FROM r GROUP BY user_id, run_no
)
SELECT user_id, level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY run_no) AS valid_to, plays
FROM runs
