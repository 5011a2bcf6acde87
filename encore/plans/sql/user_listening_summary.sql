-- Per-user plays, paid plays, distinct (song, artist) pairs, first and last play.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id, *
    FROM log_feed WHERE page = 'NextSong'
)
SELECT user_id, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(DISTINCT {'s': song, 'a': artist}) AS distinct_tracks,
       min(epoch_ms(ts)) AS first_play, max(epoch_ms(ts)) AS last_play
FROM p WHERE user_id IS NOT NULL GROUP BY 1
