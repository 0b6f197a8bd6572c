SELECT DISTINCT * FROM stored_stats
