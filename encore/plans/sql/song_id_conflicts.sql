-- Song ids delivered more than once: records, distinct versions, first and last position.
WITH s AS (SELECT * FROM song_feed WHERE song_id IS NOT NULL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rf,
              row_number() OVER (PARTITION BY song_id ORDER BY file_path DESC, line_no DESC) AS rl
    FROM s
),
agg AS (
    SELECT song_id, count(*) AS records,
           count(DISTINCT {'t': title, 'a': artist_id, 'n': artist_name, 'l': artist_location,
                           'la': artist_latitude, 'lo': artist_longitude, 'd': duration, 'y': year,
                           'ns': num_songs}) AS versions
    FROM s GROUP BY song_id HAVING count(*) > 1
)
SELECT a.song_id, a.records, a.versions, f.file_path AS first_path, f.line_no AS first_line,
       l.file_path AS last_path, l.line_no AS last_line
FROM agg a JOIN r f ON f.song_id = a.song_id AND f.rf = 1 JOIN r l ON l.song_id = a.song_id AND l.rl = 1
