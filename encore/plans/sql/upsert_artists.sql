-- Stored artists overwritten by each artist's last song record (empty strings kept).
WITH batch AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(38, 18)) AS latitude,
           CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(38, 18)) AS longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path DESC, line_no DESC) AS rn
          FROM song_feed WHERE artist_id IS NOT NULL) WHERE rn = 1
)
SELECT artist_id, name, location, latitude, longitude FROM stored_artists
WHERE artist_id NOT IN (SELECT artist_id FROM batch)
UNION ALL
SELECT * FROM batch
