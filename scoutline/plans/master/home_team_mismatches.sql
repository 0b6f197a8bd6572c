-- uses: typed_players
WITH latest AS (
    SELECT player_id, year AS last_year, esports_game_id AS last_game_id, team_id AS last_team_id
    FROM stored_stats
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY year DESC, esports_game_id DESC, team_id DESC) = 1
)
SELECT l.*, count(DISTINCT p.team_id) AS listed_teams,
    CASE WHEN count(p.player_id) = 0 THEN 'unlisted' ELSE 'other_team' END AS problem
FROM latest l LEFT JOIN typed_players p ON p.player_id = l.player_id
GROUP BY l.player_id, last_year, last_game_id, last_team_id
HAVING count(*) FILTER (p.team_id = last_team_id) = 0
