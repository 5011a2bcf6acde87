-- The stored facts as they come back from tab-separated text: empty strings read as null.
SELECT songplay_id, start_time, user_id, NULLIF(level, '') AS level, NULLIF(song_id, '') AS song_id,
       NULLIF(artist_id, '') AS artist_id, session_id, NULLIF(location, '') AS location,
       NULLIF(user_agent, '') AS user_agent
FROM stored_songplays
