-- Stored users overwritten by each user's latest play in the log (empty strings kept).
WITH batch AS (
    SELECT user_id, first_name, last_name, gender, level FROM (
        SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
               firstName AS first_name, lastName AS last_name, gender, level,
               row_number() OVER (PARTITION BY TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
                                  ORDER BY ts DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
        FROM log_feed WHERE page = 'NextSong'
    ) WHERE rn = 1 AND user_id IS NOT NULL
)
SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level FROM stored_users
WHERE user_id NOT IN (SELECT user_id FROM batch)
UNION ALL
SELECT * FROM batch
