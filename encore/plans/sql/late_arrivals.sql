-- Events stored in a file dated after the event's UTC date.
WITH d AS (
    SELECT file_path, line_no, CAST(epoch_ms(ts) AS DATE) AS event_date,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1),
                                          '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS file_date
    FROM log_feed WHERE ts IS NOT NULL
)
SELECT file_path, line_no, event_date, file_date, CAST(file_date - event_date AS INTEGER) AS days_late
FROM d WHERE file_date > event_date
