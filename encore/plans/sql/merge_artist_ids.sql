-- Stored artists after merging ids that share a name or a song id in the feed, with what now carries each id.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT artist_id FROM clean_song_feed WHERE artist_id IS NOT NULL
),
edges AS (
    SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst
    FROM clean_song_feed a JOIN clean_song_feed b ON a.artist_name = b.artist_name OR a.song_id = b.song_id
    WHERE a.artist_id IS NOT NULL AND b.artist_id IS NOT NULL
),
reach(node, other) AS (
    SELECT artist_id, artist_id FROM nodes
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
groups AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node),
merged AS (
    SELECT coalesce(g.group_id, a.artist_id) AS group_id, a.*,
           row_number() OVER (PARTITION BY coalesce(g.group_id, a.artist_id) ORDER BY a.artist_id) AS place,
           count(*) OVER (PARTITION BY coalesce(g.group_id, a.artist_id)) AS merged_ids
    FROM stored_artists a LEFT JOIN groups g ON g.node = a.artist_id
)
SELECT m.group_id AS artist_id, name, location, latitude, longitude, merged_ids,
       (SELECT count(*) FROM stored_songs s LEFT JOIN groups g ON g.node = s.artist_id
        WHERE coalesce(g.group_id, s.artist_id) = m.group_id) AS songs,
       (SELECT count(*) FROM stored_songplays s LEFT JOIN groups g ON g.node = s.artist_id
        WHERE coalesce(g.group_id, s.artist_id) = m.group_id) AS songplays
FROM merged m WHERE place = 1
