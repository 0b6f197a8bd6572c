-- uses: distinct_stats
SELECT *, row_number() OVER (
    PARTITION BY league_alias, year, esports_game_id
    ORDER BY damage_dealt, player_id, team_mode, team_id, tournament_id, damage_taken, players_killed)::INT AS place
FROM distinct_stats
