-- Per UTC date: share of plays resolved to a song, an artist, and a song of a matching artist.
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
p AS (SELECT * FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL),
f AS (
    SELECT CAST(epoch_ms(ts) AS DATE) AS date,
           EXISTS (SELECT 1 FROM songs s WHERE s.title IS NOT DISTINCT FROM p.song) AS sm,
           EXISTS (SELECT 1 FROM artists a WHERE a.name IS NOT DISTINCT FROM p.artist) AS am,
           EXISTS (SELECT 1 FROM songs s JOIN artists a ON s.artist_id = a.artist_id
                   WHERE s.title IS NOT DISTINCT FROM p.song AND a.name IS NOT DISTINCT FROM p.artist) AS cm
    FROM p
)
SELECT date, count(*) AS plays, count(*) FILTER (WHERE sm) AS song_matched,
       count(*) FILTER (WHERE am) AS artist_matched, count(*) FILTER (WHERE cm) AS consistent,
       CAST(count(*) FILTER (WHERE sm) AS DOUBLE) / count(*) AS song_rate,
       CAST(count(*) FILTER (WHERE am) AS DOUBLE) / count(*) AS artist_rate,
       CAST(count(*) FILTER (WHERE cm) AS DOUBLE) / count(*) AS consistent_rate
FROM f GROUP BY date
