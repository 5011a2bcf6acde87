-- Plays whose fact rows number more than one, with their match counts.
WITH artists AS (
    SELECT artist_id, name FROM (
        SELECT NULLIF(artist_id, '') AS artist_id, NULLIF(artist_name, '') AS name,
               row_number() OVER (PARTITION BY NULLIF(artist_id, '') ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE NULLIF(artist_id, '') IS NOT NULL
    ) WHERE rn = 1
),
songs AS (
    SELECT song_id, title, artist_id FROM (
        SELECT song_id, NULLIF(title, '') AS title, NULLIF(artist_id, '') AS artist_id,
               row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE song_id IS NOT NULL
    ) WHERE rn = 1
),
p AS (SELECT file_path, line_no, artist, song FROM log_feed WHERE page = 'NextSong'),
c AS (
    SELECT file_path, line_no,
           (SELECT count(*) FROM artists a WHERE a.name IS NOT DISTINCT FROM p.artist) AS m,
           (SELECT count(*) FROM songs s WHERE s.title IS NOT DISTINCT FROM p.song) AS n,
           EXISTS (SELECT 1 FROM songs s JOIN artists a ON s.artist_id = a.artist_id
                   WHERE s.title IS NOT DISTINCT FROM p.song AND a.name IS NOT DISTINCT FROM p.artist) AS consistent
    FROM p
)
SELECT file_path, line_no, m AS matching_artists, n AS matching_songs,
       greatest(m, 1) * greatest(n, 1) AS fact_rows, consistent
FROM c WHERE greatest(m, 1) * greatest(n, 1) > 1
