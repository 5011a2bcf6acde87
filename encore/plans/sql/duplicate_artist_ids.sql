-- Artist ids on two or more song records.
SELECT artist_id, count(*) AS records FROM song_feed WHERE artist_id IS NOT NULL
GROUP BY artist_id HAVING count(*) > 1
