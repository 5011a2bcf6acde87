-- Sessions cut by more than 30 minutes between a user's consecutive plays.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS user_id,
           ts, sessionId, file_path, line_no
    FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL
),
v AS (
    SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no) AS prev_ts,
              row_number() OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no) AS rn
    FROM p WHERE user_id IS NOT NULL
),
s AS (
    SELECT *, sum(CASE WHEN rn = 1 OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no ROWS UNBOUNDED PRECEDING) AS session_no
    FROM v
)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, min(epoch_ms(ts)) AS session_start, max(epoch_ms(ts)) AS session_end,
       count(*) AS plays, count(DISTINCT sessionId) AS app_sessions
FROM s GROUP BY user_id, session_no
