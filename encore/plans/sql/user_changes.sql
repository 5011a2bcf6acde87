-- Users of the log (latest play each, empty strings kept) classified against the stored users.
WITH b AS (
    SELECT user_id, first_name, last_name, gender, level FROM (
        SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
               firstName AS first_name, lastName AS last_name, gender, level,
               row_number() OVER (PARTITION BY TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
                                  ORDER BY ts DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
        FROM log_feed WHERE page = 'NextSong'
    ) WHERE rn = 1 AND user_id IS NOT NULL
),
j AS (
    SELECT b.user_id, s.user_id IS NOT NULL AS stored,
           list_filter([CASE WHEN b.first_name IS DISTINCT FROM s.first_name THEN 'first_name' END,
                        CASE WHEN b.last_name IS DISTINCT FROM s.last_name THEN 'last_name' END,
                        CASE WHEN b.gender IS DISTINCT FROM s.gender THEN 'gender' END,
                        CASE WHEN b.level IS DISTINCT FROM s.level THEN 'level' END],
                       lambda x: x IS NOT NULL) AS diff
    FROM b LEFT JOIN stored_users s ON b.user_id = s.user_id
)
SELECT user_id,
       CASE WHEN NOT stored THEN 'new' WHEN len(diff) = 0 THEN 'unchanged' ELSE 'updated' END AS change,
       CASE WHEN NOT stored THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed
FROM j
