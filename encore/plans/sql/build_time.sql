-- Time rows: one per distinct play timestamp (UTC wall clock).
SELECT DISTINCT epoch_ms(ts) AS start_time,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
       CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year
FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL
