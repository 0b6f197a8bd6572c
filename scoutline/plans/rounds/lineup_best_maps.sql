-- uses: round_player_damage, accepted_logs, requested_players
WITH maps AS (
    SELECT request_id, map_name, count(DISTINCT player_id) AS players,
        count(DISTINCT (league_alias, year, platform_game_id, player_id)) AS appearances,
        sum(players_killed) / appearances AS kills_per_appearance,
        sum(damage_dealt - damage_taken) / appearances AS net_per_appearance
    FROM round_player_damage
    JOIN accepted_logs USING (league_alias, year, platform_game_id)
    JOIN requested_players USING (player_id)
    WHERE map_name IS NOT NULL AND coalesce(wanted_league = league_alias, true) AND coalesce(wanted_year = year, true)
    GROUP BY request_id, map_name
)
SELECT request_id, map_name,
    row_number() OVER (PARTITION BY request_id
        ORDER BY kills_per_appearance DESC, net_per_appearance DESC, map_name)::INT AS map_rank,
    players, appearances, kills_per_appearance, net_per_appearance
FROM maps
