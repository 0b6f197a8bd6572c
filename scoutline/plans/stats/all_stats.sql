SELECT * FROM stored_stats
