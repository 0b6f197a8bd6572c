-- uses: log_summaries
SELECT * EXCLUDE (tournament_id, esports_game_id) FROM log_summaries
