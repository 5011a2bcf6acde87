-- Every song record whose artist id is on two or more records.
SELECT * FROM song_feed WHERE artist_id IN (
    SELECT artist_id FROM song_feed WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1)
