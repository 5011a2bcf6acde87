-- The first five plays in input order.
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) AS INTEGER) AS rank, file_path, line_no,
       epoch_ms(ts) AS start_time, userId, level, song, artist, sessionId, location, userAgent
FROM log_feed WHERE page = 'NextSong' ORDER BY file_path, line_no LIMIT 5
