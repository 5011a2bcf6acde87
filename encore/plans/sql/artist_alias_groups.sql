-- Artist ids linked, transitively, by a shared non-null name or song id.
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
groups AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
