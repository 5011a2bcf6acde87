-- Stored facts whose user, song, artist or time row is missing.
SELECT songplay_id, 'user' AS missing FROM stored_songplays f
WHERE NOT EXISTS (SELECT 1 FROM stored_users u WHERE u.user_id = f.user_id)
UNION ALL
SELECT songplay_id, 'song' FROM stored_songplays f
WHERE song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_songs s WHERE s.song_id = f.song_id)
UNION ALL
SELECT songplay_id, 'artist' FROM stored_songplays f
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_artists a WHERE a.artist_id = f.artist_id)
UNION ALL
SELECT songplay_id, 'time' FROM stored_songplays f
WHERE NOT EXISTS (SELECT 1 FROM stored_time t WHERE t.start_time = f.start_time)
