-- Groups of log rows identical in all event fields, at two or more positions.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY artist, auth, firstName, gender, itemInSession, lastName, length,
                                              level, location, method, page, registration, sessionId, song,
                                              status, ts, userAgent, userId
                                 ORDER BY file_path, line_no) AS rn,
              count(*) OVER (PARTITION BY artist, auth, firstName, gender, itemInSession, lastName, length,
                                          level, location, method, page, registration, sessionId, song,
                                          status, ts, userAgent, userId) AS copies
    FROM log_feed
)
SELECT file_path AS first_path, line_no AS first_line, copies, ts, userId, sessionId, itemInSession, page
FROM r WHERE rn = 1 AND copies >= 2
