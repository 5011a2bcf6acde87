-- Plays and distinct valid listeners per UTC hour window after the whole log has streamed.
SELECT date_trunc('hour', epoch_ms(ts)) AS window_start, count(*) AS plays,
       count(DISTINCT TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)) AS listeners
FROM log_feed WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1
