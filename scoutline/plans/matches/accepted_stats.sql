-- uses: log_summaries, accepted_logs
SELECT tournament_id, esports_game_id, team_id, team_mode, player_id,
    damage_dealt, damage_taken, players_killed, year, league_alias
FROM log_summaries SEMI JOIN accepted_logs USING (league_alias, year, platform_game_id)
