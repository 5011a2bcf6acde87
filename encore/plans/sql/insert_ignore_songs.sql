-- Stored songs plus the first record of each song id that is not stored yet.
WITH firsts AS (
    SELECT song_id, title, artist_id,
           CASE WHEN year BETWEEN -2147483648 AND 2147483647 THEN CAST(year AS INTEGER) END AS year, duration
    FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn
          FROM song_feed WHERE song_id IS NOT NULL) WHERE rn = 1
)
SELECT song_id, title, artist_id, year, duration FROM stored_songs
UNION ALL
SELECT * FROM firsts WHERE song_id NOT IN (SELECT song_id FROM stored_songs)
