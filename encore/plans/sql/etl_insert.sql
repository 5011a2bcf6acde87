-- Rows before and after an insert-mode load of both feeds onto the stored tables.
WITH song_bad AS (
    SELECT count(*) > 0 AS bad FROM song_feed
    WHERE song_id IS NULL OR artist_id IS NULL OR duration < 0 OR year < 0
       OR year NOT BETWEEN -2147483648 AND 2147483647
),
plays AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
log_bad AS (
    SELECT count(*) > 0 AS bad FROM plays
    WHERE ts IS NULL OR TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
       OR level IS NULL OR sessionId IS NULL OR sessionId NOT BETWEEN -2147483648 AND 2147483647
       OR length(rtrim(gender, ' ')) > 1
),
new_songs AS (
    SELECT song_id, title FROM (
        SELECT song_id, title, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE song_id IS NOT NULL
    ) WHERE rn = 1 AND song_id NOT IN (SELECT song_id FROM stored_songs) AND NOT (SELECT bad FROM song_bad)
),
songs_after AS (SELECT song_id, title FROM stored_songs UNION ALL SELECT * FROM new_songs),
batch_artists AS (
    SELECT artist_id, artist_name AS name FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path DESC, line_no DESC) AS rn
        FROM song_feed WHERE artist_id IS NOT NULL
    ) WHERE rn = 1 AND NOT (SELECT bad FROM song_bad)
),
artists_after AS (
    SELECT artist_id, name FROM stored_artists WHERE artist_id NOT IN (SELECT artist_id FROM batch_artists)
    UNION ALL SELECT * FROM batch_artists
),
new_time AS (
    SELECT DISTINCT epoch_ms(ts) AS start_time FROM plays
    WHERE ts IS NOT NULL AND epoch_ms(ts) NOT IN (SELECT start_time FROM stored_time)
),
new_users AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id FROM plays
    WHERE TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL
      AND TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) NOT IN (SELECT user_id FROM stored_users)
),
facts AS (
    SELECT 1 FROM plays p
    LEFT JOIN artists_after a ON p.artist IS NOT DISTINCT FROM a.name
    LEFT JOIN songs_after s ON p.song IS NOT DISTINCT FROM s.title
),
t AS (
    SELECT 'songs' AS table_name, (SELECT bad FROM song_bad) AS bad, (SELECT count(*) FROM stored_songs) AS before,
           (SELECT count(*) FROM new_songs) AS added
    UNION ALL SELECT 'artists', (SELECT bad FROM song_bad), (SELECT count(*) FROM stored_artists),
           (SELECT count(*) FROM batch_artists WHERE artist_id NOT IN (SELECT artist_id FROM stored_artists))
    UNION ALL SELECT 'time', (SELECT bad FROM log_bad), (SELECT count(*) FROM stored_time), (SELECT count(*) FROM new_time)
    UNION ALL SELECT 'users', (SELECT bad FROM log_bad), (SELECT count(*) FROM stored_users), (SELECT count(*) FROM new_users)
    UNION ALL SELECT 'songplays', (SELECT bad FROM log_bad), (SELECT count(*) FROM stored_songplays),
           (SELECT count(*) FROM facts)
)
SELECT table_name, CASE WHEN bad THEN 'refused' ELSE 'loaded' END AS status,
       CAST(before AS BIGINT) AS rows_before, CAST(before + CASE WHEN bad THEN 0 ELSE added END AS BIGINT) AS rows_after
FROM t
