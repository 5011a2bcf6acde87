-- Null counts of required columns of the time, users and songplays rows of a bulk load.
WITH artists AS (
    SELECT artist_id, name FROM (
        SELECT NULLIF(artist_id, '') AS artist_id, NULLIF(artist_name, '') AS name,
               row_number() OVER (PARTITION BY NULLIF(artist_id, '') ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE NULLIF(artist_id, '') IS NOT NULL
    ) WHERE rn = 1
),
songs AS (
    SELECT song_id, title FROM (
        SELECT song_id, NULLIF(title, '') AS title,
               row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE song_id IS NOT NULL
    ) WHERE rn = 1
),
plays AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
facts AS (
    SELECT epoch_ms(p.ts) AS start_time,
           TRY_CAST(regexp_extract(p.userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
           NULLIF(p.level, '') AS level,
           CASE WHEN p.sessionId BETWEEN -2147483648 AND 2147483647 THEN CAST(p.sessionId AS INTEGER) END AS session_id
    FROM plays p
    LEFT JOIN artists a ON p.artist IS NOT DISTINCT FROM a.name
    LEFT JOIN songs s ON p.song IS NOT DISTINCT FROM s.title
),
users AS (
    SELECT user_id, level FROM (
        SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
               NULLIF(level, '') AS level,
               row_number() OVER (PARTITION BY TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
                                  ORDER BY ts DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
        FROM plays
    ) WHERE rn = 1 AND user_id IS NOT NULL
),
time AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM plays WHERE ts IS NOT NULL)
SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM facts
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM facts
UNION ALL SELECT 'songplays', 'level', count(*) FILTER (WHERE level IS NULL) FROM facts
UNION ALL SELECT 'songplays', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM facts
UNION ALL SELECT 'users', 'user_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'users', 'level', count(*) FILTER (WHERE level IS NULL) FROM users
UNION ALL SELECT 'time', 'start_time', CAST(0 AS BIGINT)
UNION ALL SELECT 'time', 'hour', CAST(0 AS BIGINT)
UNION ALL SELECT 'time', 'day', CAST(0 AS BIGINT)
UNION ALL SELECT 'time', 'week', CAST(0 AS BIGINT)
UNION ALL SELECT 'time', 'month', CAST(0 AS BIGINT)
UNION ALL SELECT 'time', 'year', CAST(0 AS BIGINT)
