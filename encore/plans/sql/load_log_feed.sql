-- Status and rows of time, users and songplays after a bulk load of the log feed alone,
-- with plays resolved against the stored artists and songs.
WITH plays AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
log_bad AS (
    SELECT count(*) > 0 AS bad FROM plays
    WHERE ts IS NULL OR TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
       OR level IS NULL OR level = '' OR sessionId IS NULL OR sessionId NOT BETWEEN -2147483648 AND 2147483647
       OR length(rtrim(gender, ' ')) > 1
),
facts AS (
    SELECT 1 FROM plays p
    LEFT JOIN stored_artists a ON p.artist IS NOT DISTINCT FROM a.name
    LEFT JOIN stored_songs s ON p.song IS NOT DISTINCT FROM s.title
)
SELECT t.table_name, CASE WHEN b.bad THEN 'refused' ELSE 'loaded' END AS status,
       CAST(CASE WHEN b.bad THEN 0 ELSE t.n END AS BIGINT) AS rows
FROM (
    SELECT 'time' AS table_name, (SELECT count(DISTINCT ts) FROM plays WHERE ts IS NOT NULL) AS n
    UNION ALL SELECT 'users',
        (SELECT count(DISTINCT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)) FROM plays)
    UNION ALL SELECT 'songplays', (SELECT count(*) FROM facts)
) t, log_bad b
