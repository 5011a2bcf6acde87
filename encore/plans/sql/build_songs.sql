-- Songs rows of a bulk load: one per song record, empty strings as null.
SELECT NULLIF(song_id, '') AS song_id, NULLIF(title, '') AS title, NULLIF(artist_id, '') AS artist_id,
       CASE WHEN year BETWEEN -2147483648 AND 2147483647 THEN CAST(year AS INTEGER) END AS year,
       duration
FROM song_feed
