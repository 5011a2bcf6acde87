-- Upgrades, downgrades and other level changes per UTC date of the changing play.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
           level, ts, file_path, line_no
    FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL AND level IS NOT NULL
),
v AS (
    SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no) AS prev
    FROM p WHERE user_id IS NOT NULL
)
SELECT CAST(epoch_ms(ts) AS DATE) AS date,
       count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades,
       count(*) FILTER (WHERE NOT (prev = 'free' AND level = 'paid') AND NOT (prev = 'paid' AND level = 'free')) AS other_changes,
       count(DISTINCT user_id) AS users
FROM v WHERE prev IS NOT NULL AND prev <> level
GROUP BY 1
