-- uses: distinct_stats
WITH totals AS (
    SELECT league_alias, player_id, sum(damage_dealt)::BIGINT AS damage_dealt,
        sum(damage_taken)::BIGINT AS damage_taken, sum(players_killed)::BIGINT AS players_killed,
        count(DISTINCT esports_game_id) AS games
    FROM distinct_stats
    GROUP BY ALL
), form AS (
    SELECT *, players_killed / games AS kills_per_game, (damage_dealt - damage_taken) / games AS net_damage_per_game
    FROM totals
)
SELECT league_alias, player_id,
    row_number() OVER (PARTITION BY league_alias ORDER BY kills_per_game DESC, net_damage_per_game DESC, player_id)
        AS league_rank,
    * EXCLUDE (league_alias, player_id)
FROM form
