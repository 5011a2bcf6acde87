-- Values outside the declared ranges of the songs and time tables.
WITH t AS (
    SELECT file_path, line_no, hour(epoch_ms(ts)) AS h, day(epoch_ms(ts)) AS d, weekofyear(epoch_ms(ts)) AS w,
           month(epoch_ms(ts)) AS m, year(epoch_ms(ts)) AS y
    FROM log_feed WHERE page = 'NextSong'
)
SELECT file_path, line_no, 'year' AS rule, CAST(year AS DOUBLE) AS value FROM song_feed WHERE year < 0
UNION ALL SELECT file_path, line_no, 'duration', duration FROM song_feed WHERE duration < 0
UNION ALL SELECT file_path, line_no, 'hour', CAST(h AS DOUBLE) FROM t WHERE h NOT BETWEEN 0 AND 24
UNION ALL SELECT file_path, line_no, 'day', CAST(d AS DOUBLE) FROM t WHERE d NOT BETWEEN 1 AND 31
UNION ALL SELECT file_path, line_no, 'week', CAST(w AS DOUBLE) FROM t WHERE w NOT BETWEEN 1 AND 53
UNION ALL SELECT file_path, line_no, 'month', CAST(m AS DOUBLE) FROM t WHERE m NOT BETWEEN 1 AND 12
UNION ALL SELECT file_path, line_no, 'time_year', CAST(y AS DOUBLE) FROM t WHERE y < 0
