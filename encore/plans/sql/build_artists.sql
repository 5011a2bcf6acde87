-- Artists of a bulk load: the first record of each artist id in input order.
SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT NULLIF(artist_id, '') AS artist_id, NULLIF(artist_name, '') AS name,
           NULLIF(artist_location, '') AS location,
           CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(38, 18)) AS latitude,
           CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(38, 18)) AS longitude,
           row_number() OVER (PARTITION BY NULLIF(artist_id, '') ORDER BY file_path, line_no) AS rn
    FROM song_feed WHERE NULLIF(artist_id, '') IS NOT NULL
) WHERE rn = 1
