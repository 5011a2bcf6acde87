-- Most plays running at one moment of each date, counted anew at every moment a play starts and at midnight.
WITH plays AS (
    SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
                    registration, sessionId, song, status, ts, userAgent, userId
    FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL AND isfinite(length) AND length >= 1
),
runs AS (SELECT ts AS a, ts + CAST(floor(least(length, 1e12)) AS BIGINT) * 1000 AS b FROM plays),
moments AS (SELECT a AS t FROM runs UNION SELECT a - a % 86400000 FROM runs),
running AS (
    SELECT t, count(a) AS n FROM moments LEFT JOIN runs ON a <= t AND t < b GROUP BY t
)
SELECT CAST(epoch_ms(t) AS DATE) AS date, n AS peak, epoch_ms(t) AS peak_time
FROM running
QUALIFY row_number() OVER (PARTITION BY CAST(epoch_ms(t) AS DATE) ORDER BY n DESC, t) = 1
