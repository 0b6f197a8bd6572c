-- uses: log_summaries
SELECT *, row_number() OVER (
    PARTITION BY league_alias, year, platform_game_id
    ORDER BY damage_dealt, player_id, team_mode, team_id NULLS FIRST)::INT AS place
FROM log_summaries
