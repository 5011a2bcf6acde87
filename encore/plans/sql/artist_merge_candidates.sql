-- Artist ids of alias groups with two or more ids, with each id's bulk-loaded name and location.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT artist_id FROM song_feed WHERE artist_id IS NOT NULL
),
edges AS (
    SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst
    FROM song_feed a JOIN song_feed b
      ON a.artist_name = b.artist_name OR a.song_id = b.song_id
    WHERE a.artist_id IS NOT NULL AND b.artist_id IS NOT NULL
),
reach(node, other) AS (
    SELECT artist_id, artist_id FROM nodes
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
groups AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node),
sized AS (SELECT node, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups),
artists AS (
    SELECT artist_id, name, location FROM (
        SELECT NULLIF(artist_id, '') AS artist_id, NULLIF(artist_name, '') AS name,
               NULLIF(artist_location, '') AS location,
               row_number() OVER (PARTITION BY NULLIF(artist_id, '') ORDER BY file_path, line_no) AS rn
        FROM song_feed WHERE NULLIF(artist_id, '') IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.group_id, s.group_size, s.node AS artist_id, a.name, a.location
FROM sized s LEFT JOIN artists a ON a.artist_id = s.node
WHERE s.group_size >= 2
