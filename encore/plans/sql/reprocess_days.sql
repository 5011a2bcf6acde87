-- Stored facts outside 2023-09-11 to 2023-09-24, and the facts of all valid plays of these days under new ids.
WITH stay AS (
    SELECT * FROM stored_songplays
    WHERE start_time < TIMESTAMP '2023-09-11' OR start_time >= TIMESTAMP '2023-09-25'
),
plays AS (
    SELECT epoch_ms(ts) AS start_time, TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id, *
    FROM log_feed WHERE page = 'NextSong' AND ts >= 1694390400000 AND ts < 1695600000000
),
facts AS (
    SELECT p.*, s.song_id, a.artist_id
    FROM plays p
    LEFT JOIN stored_artists a ON p.artist IS NOT DISTINCT FROM a.name
    LEFT JOIN stored_songs s ON p.song IS NOT DISTINCT FROM s.title
    WHERE user_id IS NOT NULL AND level IS NOT NULL AND sessionId BETWEEN -2147483648 AND 2147483647
      AND coalesce(length(rtrim(gender, ' ')), 0) <= 1
)
SELECT * FROM stay
UNION ALL
SELECT (SELECT coalesce(max(songplay_id), 0) FROM stay)
           + row_number() OVER (ORDER BY start_time, file_path, line_no, artist_id NULLS LAST, song_id NULLS LAST),
       start_time, user_id, level, song_id, artist_id, CAST(sessionId AS INTEGER), location, userAgent
FROM facts
