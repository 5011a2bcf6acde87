-- Play values that do not fit their warehouse column types.
WITH p AS (SELECT * FROM log_feed WHERE page = 'NextSong')
SELECT file_path, line_no, 'user_id' AS rule, userId AS value FROM p
    WHERE userId IS NOT NULL AND TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
UNION ALL SELECT file_path, line_no, 'session_id', CAST(sessionId AS VARCHAR) FROM p
    WHERE sessionId NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT file_path, line_no, 'gender', gender FROM p WHERE length(rtrim(gender, ' ')) > 1
