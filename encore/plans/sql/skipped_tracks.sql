-- Per track text: plays with a next play of the same user, and plays cut short by it.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
           ts, length, song, artist, file_path, line_no
    FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL
),
v AS (
    SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no) AS next_ts
    FROM p WHERE user_id IS NOT NULL
)
SELECT song, artist, count(*) AS plays, count(*) FILTER (WHERE next_ts - ts < length * 1000.0) AS skips,
       CAST(count(*) FILTER (WHERE next_ts - ts < length * 1000.0) AS DOUBLE) / count(*) AS skip_rate
FROM v WHERE next_ts IS NOT NULL AND length IS NOT NULL
GROUP BY song, artist
