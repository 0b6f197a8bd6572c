-- uses: round_roster, accepted_logs, parsed_events, first_valid_mappings
-- uses: round_results, opening_duels, trade_kills, round_player_damage
WITH winners AS (
    SELECT league_alias, year, platform_game_id,
        CASE WHEN json_type(payload, '$.winningTeam.value') LIKE '%BIGINT'
            THEN team_ids[list_position(team_slots, try_cast(payload ->> '$.winningTeam.value' AS INT))]
            END AS winner_id
    FROM parsed_events JOIN first_valid_mappings USING (league_alias, platform_game_id)
    WHERE event_name = 'gameDecided'
    QUALIFY row_number() OVER (PARTITION BY league_alias, year, platform_game_id ORDER BY event_pos DESC) = 1
), opponents AS (
    SELECT league_alias, year, platform_game_id, team_id, team_id = winner_id AS won
    FROM (SELECT DISTINCT league_alias, year, platform_game_id, team_id FROM round_roster)
    JOIN accepted_logs USING (league_alias, year, platform_game_id)
    JOIN winners USING (league_alias, year, platform_game_id)
    WINDOW game AS (PARTITION BY league_alias, year, platform_game_id)
    QUALIFY count(*) OVER game = 2 AND bool_or(team_id = winner_id) OVER game
), memberships AS (
    SELECT league_alias, year, platform_game_id, round_num, player_id, min(team_id) AS team_id
    FROM round_roster
    GROUP BY ALL
), feats AS (
    SELECT league_alias, year, platform_game_id, round_num, killer_id AS player_id, 'opening_kills' AS factor
    FROM opening_duels
    UNION ALL SELECT league_alias, year, platform_game_id, round_num, avenger_id, 'trades' FROM trade_kills
), credits AS (
    SELECT league_alias, year, platform_game_id, team_id, factor, 1 AS amount
    FROM feats JOIN memberships USING (league_alias, year, platform_game_id, round_num, player_id)
    UNION ALL SELECT league_alias, year, platform_game_id, winning_team_id, 'pistol_rounds', 1
    FROM round_results WHERE round_num IN (1, 13)
    UNION ALL SELECT league_alias, year, platform_game_id, team_id, 'kills', players_killed FROM round_player_damage
    UNION ALL SELECT league_alias, year, platform_game_id, team_id, 'damage', damage_dealt FROM round_player_damage
), totals AS (
    SELECT league_alias, year, platform_game_id, factor, won, coalesce(sum(amount), 0) AS total
    FROM (SELECT *, unnest(['pistol_rounds', 'opening_kills', 'trades', 'kills', 'damage']) AS factor FROM opponents)
    LEFT JOIN credits USING (league_alias, year, platform_game_id, team_id, factor)
    GROUP BY ALL
), margins AS (
    SELECT *, 2 * total - sum(total) OVER (PARTITION BY league_alias, year, platform_game_id, factor) AS margin
    FROM totals
)
SELECT league_alias, year, factor, count(*) FILTER (won) AS games,
    count(*) FILTER (won AND margin > 0) AS winner_ahead, count(*) FILTER (won AND margin < 0) AS loser_ahead,
    avg(margin) FILTER (won) AS mean_lead,
    CASE WHEN min(total) < max(total) THEN round(corr(total, won::INT), 9) END AS correlation
FROM margins
GROUP BY ALL
