-- Top 100 songs by plays resolved to them (a play counts once per matched song).
WITH songs AS (
    SELECT song_id, title FROM (
        SELECT song_id, NULLIF(title, '') AS title,
               row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE song_id IS NOT NULL
    ) WHERE rn = 1
),
per_title AS (SELECT song, count(*) AS plays FROM log_feed WHERE page = 'NextSong' GROUP BY song),
counted AS (
    SELECT s.song_id, s.title, t.plays FROM songs s JOIN per_title t ON s.title IS NOT DISTINCT FROM t.song
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, title, plays
FROM counted ORDER BY plays DESC, song_id LIMIT 100
