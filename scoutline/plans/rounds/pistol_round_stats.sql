-- uses: round_roster, round_results, round_player_damage
WITH played AS (
    SELECT league_alias, year, platform_game_id, round_num, player_id, round_num IN (1, 13) AS pistol,
        bool_or(team_id = winning_team_id) AS won
    FROM round_roster JOIN round_results USING (league_alias, year, platform_game_id, round_num)
    WHERE winning_team_id IS NOT NULL
    GROUP BY ALL
), killed AS (
    SELECT league_alias, year, platform_game_id, round_num, player_id, sum(players_killed) AS kills
    FROM round_player_damage
    GROUP BY ALL
)
SELECT league_alias, player_id,
    count(*) FILTER (pistol) AS pistol_rounds, count(*) FILTER (pistol AND won) AS pistol_wins,
    coalesce(sum(kills) FILTER (pistol), 0)::BIGINT AS pistol_kills,
    count(*) FILTER (NOT pistol) AS other_rounds, count(*) FILTER (NOT pistol AND won) AS other_wins,
    pistol_wins / nullif(pistol_rounds, 0) - other_wins / nullif(other_rounds, 0) AS pistol_edge
FROM played LEFT JOIN killed USING (league_alias, year, platform_game_id, round_num, player_id)
GROUP BY league_alias, player_id
