-- uses: ledger_with_sides, first_valid_mappings
SELECT league_alias, year, platform_game_id, tournament_id, esports_game_id, team_id, team_mode, player_id,
    sum(damage_dealt)::BIGINT AS damage_dealt, sum(damage_taken)::BIGINT AS damage_taken,
    sum(players_killed)::BIGINT AS players_killed
FROM ledger_with_sides JOIN first_valid_mappings USING (league_alias, platform_game_id)
GROUP BY ALL
