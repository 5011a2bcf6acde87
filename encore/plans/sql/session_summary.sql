-- Plays, time span and distinct tracks per (user, session).
WITH p AS (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id, *
    FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL
)
SELECT user_id, sessionId AS session_id, count(*) AS plays,
       min(epoch_ms(ts)) AS first_play, max(epoch_ms(ts)) AS last_play,
       (max(ts) - min(ts)) / 1000.0 AS span_seconds,
       count(DISTINCT song) AS distinct_tracks
FROM p WHERE user_id IS NOT NULL GROUP BY 1, 2
