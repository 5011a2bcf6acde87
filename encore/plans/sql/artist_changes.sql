-- Artists of the feed (last record each) classified against the stored artists.
WITH b AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(38, 18)) AS latitude, CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(38, 18)) AS longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path DESC, line_no DESC) AS rn
          FROM song_feed WHERE artist_id IS NOT NULL) WHERE rn = 1
),
j AS (
    SELECT b.artist_id, s.artist_id IS NOT NULL AS stored,
           list_filter([CASE WHEN b.name IS DISTINCT FROM s.name THEN 'name' END,
                        CASE WHEN b.location IS DISTINCT FROM s.location THEN 'location' END,
                        CASE WHEN b.latitude IS DISTINCT FROM s.latitude THEN 'latitude' END,
                        CASE WHEN b.longitude IS DISTINCT FROM s.longitude THEN 'longitude' END],
                       lambda x: x IS NOT NULL) AS diff
    FROM b LEFT JOIN stored_artists s ON b.artist_id = s.artist_id
)
SELECT artist_id,
       CASE WHEN NOT stored THEN 'new' WHEN len(diff) = 0 THEN 'unchanged' ELSE 'updated' END AS change,
       CASE WHEN NOT stored THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed
FROM j
