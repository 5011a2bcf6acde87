-- Of facts that are equal in everything but their id, the one with the least id.
SELECT min(songplay_id) AS songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM stored_songplays GROUP BY ALL
