-- Song records per artist id, ranked by count (ties by id).
SELECT artist_id, count(*) AS records,
       CAST(row_number() OVER (ORDER BY count(*) DESC, artist_id) AS INTEGER) AS rank
FROM song_feed WHERE artist_id IS NOT NULL GROUP BY artist_id
