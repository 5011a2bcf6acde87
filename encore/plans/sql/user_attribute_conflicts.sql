-- Users whose plays show two or more distinct values of an attribute, with the latest value.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id, *
    FROM log_feed WHERE page = 'NextSong'
),
s AS (
    SELECT user_id, 'firstName' AS attribute, firstName AS value, ts, file_path, line_no FROM p
    UNION ALL SELECT user_id, 'lastName', lastName, ts, file_path, line_no FROM p
    UNION ALL SELECT user_id, 'gender', gender, ts, file_path, line_no FROM p
    UNION ALL SELECT user_id, 'location', location, ts, file_path, line_no FROM p
),
v AS (SELECT * FROM s WHERE user_id IS NOT NULL AND value IS NOT NULL),
latest AS (
    SELECT user_id, attribute, value AS latest_value FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, attribute
                                     ORDER BY ts DESC NULLS LAST, file_path DESC, line_no DESC) AS rn FROM v
    ) WHERE rn = 1
),
c AS (SELECT user_id, attribute, count(DISTINCT value) AS distinct_values FROM v GROUP BY 1, 2)
SELECT c.user_id, c.attribute, c.distinct_values, l.latest_value
FROM c JOIN latest l USING (user_id, attribute) WHERE c.distinct_values >= 2
