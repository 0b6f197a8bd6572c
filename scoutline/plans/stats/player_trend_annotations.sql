-- uses: distinct_stats
WITH sides AS (
    SELECT league_alias, player_id,
        CASE WHEN team_mode = 'A' THEN 'attacking team' ELSE 'defending team' END AS team_role,
        year, esports_game_id, sum(damage_dealt)::BIGINT AS damage_dealt
    FROM distinct_stats
    GROUP BY ALL
), compared AS (
    SELECT *, (count(*) OVER recent)::INT AS prior_games, avg(damage_dealt) OVER recent AS prior_mean
    FROM sides
    WINDOW recent AS (PARTITION BY league_alias, player_id, team_role ORDER BY year, esports_game_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN prior_games = 0 THEN 'first game'
    WHEN damage_dealt > prior_mean THEN 'rising'
    WHEN damage_dealt < prior_mean THEN 'falling'
    ELSE 'steady' END AS trend
FROM compared
