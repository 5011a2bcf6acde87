-- Titles held by two or more songs (first record per song id), with distinct artists.
WITH songs AS (
    SELECT song_id, title, artist_id FROM (
        SELECT song_id, NULLIF(title, '') AS title, NULLIF(artist_id, '') AS artist_id,
               row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE song_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT title, count(*) AS songs, count(DISTINCT artist_id) AS artists
FROM songs GROUP BY title HAVING count(*) >= 2
