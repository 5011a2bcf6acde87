-- Monthly plays of each artist's own songs: by song, by artist and in all, each play once in a row.
WITH artists AS (
    SELECT NULLIF(artist_id, '') AS artist_id, NULLIF(artist_name, '') AS artist_name
    FROM clean_song_feed WHERE NULLIF(artist_id, '') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) = 1
),
songs AS (
    SELECT song_id, NULLIF(title, '') AS title, NULLIF(artist_id, '') AS artist_id
    FROM clean_song_feed WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) = 1
),
facts AS (
    SELECT p.file_path, p.line_no, year(epoch_ms(p.ts)) AS year, month(epoch_ms(p.ts)) AS month, p.level,
           TRY_CAST(regexp_extract(p.userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
           a.artist_id, s.song_id, a.artist_name, s.title
    FROM clean_log_feed p
    JOIN artists a ON p.artist IS NOT DISTINCT FROM a.artist_name
    JOIN songs s ON p.song IS NOT DISTINCT FROM s.title AND s.artist_id = a.artist_id
    WHERE p.page = 'NextSong'
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, artist_id, song_id,
       CASE WHEN grouping(artist_id) = 0 THEN min(artist_name) END AS artist_name,
       CASE WHEN grouping(song_id) = 0 THEN min(title) END AS title,
       count(DISTINCT (file_path, line_no)) AS plays,
       count(DISTINCT (file_path, line_no)) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM facts
GROUP BY GROUPING SETS ((year, month, artist_id, song_id), (year, month, artist_id), (year, month))
