WITH games AS (
    SELECT *, row_number() OVER career AS game_no,
        lag(team_id) OVER career AS team_before, lag(league_alias) OVER career AS league_before
    FROM (SELECT DISTINCT player_id, year, esports_game_id, league_alias, team_id FROM stored_stats)
    WINDOW career AS (PARTITION BY player_id ORDER BY year, esports_game_id, league_alias, team_id)
), numbered AS (
    SELECT *, count(*) FILTER (game_no = 1 OR team_before <> team_id OR league_before <> league_alias)
        OVER (PARTITION BY player_id ORDER BY game_no)::INT AS spell_no
    FROM games
)
SELECT player_id, spell_no, league_alias, team_id, count(*) AS games,
    arg_min(esports_game_id, game_no) AS first_game_id, arg_max(esports_game_id, game_no) AS last_game_id,
    CASE WHEN spell_no = 1 THEN 'debut'
        WHEN first(league_before ORDER BY game_no) <> league_alias THEN 'league_move'
        ELSE 'transfer' END AS arrival,
    first(team_before ORDER BY game_no) AS previous_team_id
FROM numbered
GROUP BY player_id, spell_no, league_alias, team_id
