-- Plays and distinct non-empty user ids per UTC hour of day and level.
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS users
FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1, 2
