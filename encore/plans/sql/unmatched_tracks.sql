-- (song, artist) texts of plays that no catalogue title matches.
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
p AS (SELECT * FROM log_feed WHERE page = 'NextSong')
SELECT song, artist, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS users
FROM p WHERE NOT EXISTS (SELECT 1 FROM songs s WHERE s.title IS NOT DISTINCT FROM p.song)
GROUP BY song, artist
