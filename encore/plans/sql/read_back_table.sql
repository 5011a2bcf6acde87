-- The stored fact table, unchanged.
SELECT * FROM stored_songplays
