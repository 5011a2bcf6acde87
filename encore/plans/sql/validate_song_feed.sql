-- Song records that would make a bulk load fail, with the broken rule.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn FROM song_feed
)
SELECT file_path, line_no, song_id, 'song_id_null' AS rule FROM song_feed WHERE song_id IS NULL
UNION ALL SELECT file_path, line_no, song_id, 'artist_id_null' FROM song_feed WHERE artist_id IS NULL OR artist_id = ''
UNION ALL SELECT file_path, line_no, song_id, 'duration_negative' FROM song_feed WHERE duration < 0
UNION ALL SELECT file_path, line_no, song_id, 'year_negative' FROM song_feed WHERE year < 0
UNION ALL SELECT file_path, line_no, song_id, 'year_not_int' FROM song_feed
    WHERE year NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT file_path, line_no, song_id, 'song_id_repeated' FROM r WHERE song_id IS NOT NULL AND rn > 1
