-- The ten tracks that most sessions hold together with each track.
WITH held AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id, sessionId, song, artist
    FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL AND song IS NOT NULL
),
pairs AS (
    SELECT a.song, a.artist, b.song AS related_song, b.artist AS related_artist, count(*) AS together
    FROM held a JOIN held b ON a.user_id = b.user_id AND a.sessionId = b.sessionId
        AND (a.song <> b.song OR a.artist IS DISTINCT FROM b.artist)
    GROUP BY ALL
)
SELECT song, artist,
       row_number() OVER (PARTITION BY song, artist
                          ORDER BY together DESC, related_song, related_artist NULLS LAST) AS rank,
       related_song, related_artist, together
FROM pairs QUALIFY rank <= 10
