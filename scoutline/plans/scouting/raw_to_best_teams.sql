-- uses: accepted_stats, served_player_regions
WITH form AS (
    SELECT league_alias, player_id, count(DISTINCT esports_game_id) AS games,
        sum(players_killed) / games AS kills_per_game, sum(damage_dealt - damage_taken) / games AS net_damage_per_game
    FROM accepted_stats
    GROUP BY league_alias, player_id
)
SELECT league_alias, league_region,
    row_number() OVER (PARTITION BY league_alias, league_region
        ORDER BY kills_per_game DESC, net_damage_per_game DESC, player_id)::INT AS team_rank,
    player_id, games, kills_per_game, net_damage_per_game
FROM form JOIN served_player_regions USING (player_id)
WHERE league_region IS NOT NULL
QUALIFY team_rank <= 5 AND count(*) OVER (PARTITION BY league_alias, league_region) >= 5
