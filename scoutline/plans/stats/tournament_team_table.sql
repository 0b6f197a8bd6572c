-- uses: distinct_stats, typed_tournaments, typed_teams
WITH entries AS (
    SELECT league_alias, tournament_id, team_id, count(DISTINCT esports_game_id) AS games,
        sum(players_killed) / games AS kills_per_game, sum(damage_dealt - damage_taken) / games AS net_damage_per_game,
        first(player_id ORDER BY own_kills DESC, player_id) AS top_player_id
    FROM (
        SELECT *, sum(players_killed) OVER (PARTITION BY league_alias, tournament_id, team_id, player_id) AS own_kills
        FROM distinct_stats)
    GROUP BY league_alias, tournament_id, team_id
)
SELECT league_alias, tournament_id, team_id,
    (SELECT min(tournament_name) FROM typed_tournaments t
        WHERE t.league_alias = e.league_alias AND t.tournament_id = e.tournament_id) AS tournament_name,
    (SELECT first(team_name ORDER BY file_pos) FROM typed_teams t
        WHERE t.league_alias = e.league_alias AND t.team_id = e.team_id) AS team_name,
    row_number() OVER (PARTITION BY league_alias, tournament_id
        ORDER BY kills_per_game DESC, net_damage_per_game DESC, team_id)::INT AS place,
    games, kills_per_game, net_damage_per_game, top_player_id
FROM entries e
