-- Top 100 artists by plays resolved to them, with distinct listeners.
WITH artists AS (
    SELECT artist_id, name FROM (
        SELECT NULLIF(artist_id, '') AS artist_id, NULLIF(artist_name, '') AS name,
               row_number() OVER (PARTITION BY NULLIF(artist_id, '') ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE NULLIF(artist_id, '') IS NOT NULL
    ) WHERE rn = 1
),
per_name AS (
    SELECT artist, count(*) AS plays,
           count(DISTINCT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)) AS listeners
    FROM log_feed WHERE page = 'NextSong' GROUP BY artist
),
counted AS (
    SELECT a.artist_id, a.name, t.plays, t.listeners
    FROM artists a JOIN per_name t ON a.name IS NOT DISTINCT FROM t.artist
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank,
       artist_id, name, plays, listeners
FROM counted ORDER BY plays DESC, artist_id LIMIT 100
