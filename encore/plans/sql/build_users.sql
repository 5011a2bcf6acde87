-- Users of a bulk load: attributes of each user's latest play.
SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
           NULLIF(firstName, '') AS first_name, NULLIF(lastName, '') AS last_name,
           NULLIF(gender, '') AS gender, NULLIF(level, '') AS level,
           row_number() OVER (PARTITION BY TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
                              ORDER BY ts DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
    FROM log_feed WHERE page = 'NextSong'
) WHERE rn = 1 AND user_id IS NOT NULL
