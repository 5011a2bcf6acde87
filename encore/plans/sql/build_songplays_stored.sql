-- Fact rows resolved against the stored artists and songs.
WITH plays AS (
    SELECT * FROM log_feed WHERE page = 'NextSong'
),
facts AS (
    SELECT epoch_ms(p.ts) AS start_time,
           TRY_CAST(regexp_extract(p.userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
           NULLIF(p.level, '') AS level,
           s.song_id, a.artist_id,
           CASE WHEN p.sessionId BETWEEN -2147483648 AND 2147483647 THEN CAST(p.sessionId AS INTEGER) END AS session_id,
           NULLIF(p.location, '') AS location,
           NULLIF(p.userAgent, '') AS user_agent,
           p.file_path, p.line_no
    FROM plays p
    LEFT JOIN stored_artists a ON p.artist IS NOT DISTINCT FROM a.name
    LEFT JOIN stored_songs s ON p.song IS NOT DISTINCT FROM s.title
)
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS LAST, file_path, line_no,
                                        artist_id NULLS LAST, song_id NULLS LAST) AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM facts
