-- Song ids of the feed that are null, repeated, or already stored.
WITH c AS (SELECT song_id, count(*) AS records FROM song_feed GROUP BY song_id)
SELECT song_id, 'null' AS reason, records FROM c WHERE song_id IS NULL
UNION ALL SELECT song_id, 'repeated', records FROM c WHERE song_id IS NOT NULL AND records > 1
UNION ALL SELECT song_id, 'stored', records FROM c WHERE song_id IN (SELECT song_id FROM stored_songs)
