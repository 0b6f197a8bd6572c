-- uses: distinct_stats
WITH played AS (
    SELECT *, avg(net) OVER (PARTITION BY player_id) AS mean
    FROM (
        SELECT league_alias, year, esports_game_id, team_id, player_id, sum(damage_dealt - damage_taken) AS net
        FROM distinct_stats
        GROUP BY ALL)
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS games_together,
    avg(a.net + b.net) AS net_together, min(a.mean + b.mean) AS net_expected
FROM played a JOIN played b USING (league_alias, year, esports_game_id, team_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
