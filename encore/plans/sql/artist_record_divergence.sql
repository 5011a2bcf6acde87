-- Artists whose first and last song records differ in name, location or coordinates.
WITH s AS (SELECT * FROM song_feed WHERE artist_id IS NOT NULL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) AS rf,
              row_number() OVER (PARTITION BY artist_id ORDER BY file_path DESC, line_no DESC) AS rl,
              count(*) OVER (PARTITION BY artist_id) AS records
    FROM s
),
fl AS (
    SELECT f.artist_id, f.records,
           list_filter([CASE WHEN f.artist_name IS DISTINCT FROM l.artist_name THEN 'artist_name' END,
                        CASE WHEN f.artist_location IS DISTINCT FROM l.artist_location THEN 'artist_location' END,
                        CASE WHEN f.artist_latitude IS DISTINCT FROM l.artist_latitude THEN 'artist_latitude' END,
                        CASE WHEN f.artist_longitude IS DISTINCT FROM l.artist_longitude THEN 'artist_longitude' END],
                       lambda x: x IS NOT NULL) AS changed,
           f.artist_location AS first_location, l.artist_location AS last_location
    FROM r f JOIN r l ON f.artist_id = l.artist_id AND f.rf = 1 AND l.rl = 1
)
SELECT * FROM fl WHERE len(changed) > 0
