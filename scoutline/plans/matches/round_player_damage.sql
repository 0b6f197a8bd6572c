-- uses: ledger_with_sides
SELECT league_alias, year, platform_game_id, round_num, team_id, team_mode, player_id, count(*) AS entries,
    sum(damage_dealt)::BIGINT AS damage_dealt, sum(damage_taken)::BIGINT AS damage_taken,
    sum(players_killed)::BIGINT AS players_killed
FROM ledger_with_sides
GROUP BY ALL
