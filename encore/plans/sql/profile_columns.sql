-- Row count, type and non-null count of each log_feed column.
SELECT 'file_path' AS column_name, 1 AS position, 'string' AS data_type, count(file_path) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'line_no' AS column_name, 2 AS position, 'int' AS data_type, count(line_no) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'artist' AS column_name, 3 AS position, 'string' AS data_type, count(artist) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'auth' AS column_name, 4 AS position, 'string' AS data_type, count(auth) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'firstName' AS column_name, 5 AS position, 'string' AS data_type, count(firstName) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'gender' AS column_name, 6 AS position, 'string' AS data_type, count(gender) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'itemInSession' AS column_name, 7 AS position, 'bigint' AS data_type, count(itemInSession) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'lastName' AS column_name, 8 AS position, 'string' AS data_type, count(lastName) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'length' AS column_name, 9 AS position, 'double' AS data_type, count(length) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'level' AS column_name, 10 AS position, 'string' AS data_type, count(level) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'location' AS column_name, 11 AS position, 'string' AS data_type, count(location) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'method' AS column_name, 12 AS position, 'string' AS data_type, count(method) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'page' AS column_name, 13 AS position, 'string' AS data_type, count(page) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'registration' AS column_name, 14 AS position, 'double' AS data_type, count(registration) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'sessionId' AS column_name, 15 AS position, 'bigint' AS data_type, count(sessionId) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'song' AS column_name, 16 AS position, 'string' AS data_type, count(song) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'status' AS column_name, 17 AS position, 'bigint' AS data_type, count(status) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'ts' AS column_name, 18 AS position, 'bigint' AS data_type, count(ts) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'userAgent' AS column_name, 19 AS position, 'string' AS data_type, count(userAgent) AS non_null, count(*) AS rows FROM log_feed
UNION ALL SELECT 'userId' AS column_name, 20 AS position, 'string' AS data_type, count(userId) AS non_null, count(*) AS rows FROM log_feed
