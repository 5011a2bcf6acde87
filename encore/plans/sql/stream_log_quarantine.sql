-- The quarantine after the whole log has streamed: every play and bulk-load rule it breaks.
WITH p AS (SELECT * FROM log_feed WHERE page = 'NextSong')
SELECT file_path, line_no, userId, 'ts_null' AS rule FROM p WHERE ts IS NULL
UNION ALL SELECT file_path, line_no, userId, 'user_id_invalid' FROM p
    WHERE TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
UNION ALL SELECT file_path, line_no, userId, 'level_null' FROM p WHERE level IS NULL OR level = ''
UNION ALL SELECT file_path, line_no, userId, 'session_id_invalid' FROM p
    WHERE sessionId IS NULL OR sessionId NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT file_path, line_no, userId, 'gender_too_long' FROM p WHERE length(rtrim(gender, ' ')) > 1
