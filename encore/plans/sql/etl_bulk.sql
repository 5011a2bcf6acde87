-- Status and stored rows per table after a reset and a bulk load of both feeds.
WITH song_rank AS (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn FROM song_feed
),
song_bad AS (
    SELECT count(*) > 0 AS bad FROM song_rank
    WHERE song_id IS NULL OR artist_id IS NULL OR artist_id = '' OR duration < 0 OR year < 0
       OR year NOT BETWEEN -2147483648 AND 2147483647 OR (song_id IS NOT NULL AND rn > 1)
),
plays AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
log_bad AS (
    SELECT count(*) > 0 AS bad FROM plays
    WHERE ts IS NULL OR TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
       OR level IS NULL OR level = '' OR sessionId IS NULL OR sessionId NOT BETWEEN -2147483648 AND 2147483647
       OR length(rtrim(gender, ' ')) > 1
),
artists AS (
    SELECT artist_id, name FROM (
        SELECT NULLIF(artist_id, '') AS artist_id, NULLIF(artist_name, '') AS name,
               row_number() OVER (PARTITION BY NULLIF(artist_id, '') ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE NULLIF(artist_id, '') IS NOT NULL
    ) WHERE rn = 1 AND NOT (SELECT bad FROM song_bad)
),
songs AS (
    SELECT song_id, NULLIF(title, '') AS title FROM song_feed WHERE NOT (SELECT bad FROM song_bad)
),
facts AS (
    SELECT 1 FROM plays p
    LEFT JOIN artists a ON p.artist IS NOT DISTINCT FROM a.name
    LEFT JOIN songs s ON p.song IS NOT DISTINCT FROM s.title
),
counts AS (
    SELECT (SELECT count(*) FROM song_feed) AS songs,
           (SELECT count(DISTINCT NULLIF(artist_id, '')) FROM song_feed) AS artists,
           (SELECT count(DISTINCT ts) FROM plays WHERE ts IS NOT NULL) AS time,
           (SELECT count(DISTINCT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)) FROM plays) AS users,
           (SELECT count(*) FROM facts) AS songplays
)
SELECT t.table_name,
       CASE WHEN t.bad THEN 'refused' ELSE 'loaded' END AS status,
       CAST(CASE WHEN t.bad THEN 0 ELSE t.n END AS BIGINT) AS rows
FROM (
    SELECT 'songs' AS table_name, (SELECT bad FROM song_bad) AS bad, (SELECT songs FROM counts) AS n
    UNION ALL SELECT 'artists', (SELECT bad FROM song_bad), (SELECT artists FROM counts)
    UNION ALL SELECT 'time', (SELECT bad FROM log_bad), (SELECT time FROM counts)
    UNION ALL SELECT 'users', (SELECT bad FROM log_bad), (SELECT users FROM counts)
    UNION ALL SELECT 'songplays', (SELECT bad FROM log_bad), (SELECT songplays FROM counts)
) t
