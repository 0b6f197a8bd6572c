-- uses: damage_ledger
SELECT league_alias, year, platform_game_id, player_id, sum(damage_dealt)::BIGINT AS damage_dealt,
    sum(damage_taken)::BIGINT AS damage_taken, sum(players_killed)::BIGINT AS players_killed
FROM damage_ledger
WHERE player_id IS NOT NULL
GROUP BY ALL
