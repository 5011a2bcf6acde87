-- Status and rows of songs and artists after a bulk load of the song feed alone.
WITH song_rank AS (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn FROM song_feed
),
song_bad AS (
    SELECT count(*) > 0 AS bad FROM song_rank
    WHERE song_id IS NULL OR artist_id IS NULL OR artist_id = '' OR duration < 0 OR year < 0
       OR year NOT BETWEEN -2147483648 AND 2147483647 OR (song_id IS NOT NULL AND rn > 1)
)
SELECT 'songs' AS table_name, CASE WHEN bad THEN 'refused' ELSE 'loaded' END AS status,
       CAST(CASE WHEN bad THEN 0 ELSE (SELECT count(*) FROM song_feed) END AS BIGINT) AS rows FROM song_bad
UNION ALL
SELECT 'artists', CASE WHEN bad THEN 'refused' ELSE 'loaded' END,
       CAST(CASE WHEN bad THEN 0 ELSE (SELECT count(DISTINCT NULLIF(artist_id, '')) FROM song_feed) END AS BIGINT)
FROM song_bad
