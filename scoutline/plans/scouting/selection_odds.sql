-- uses: player_leaderboard
WITH players AS (
    SELECT league_alias, unnest([5, 10, 20]) AS shortlist_size, player_id, league_rank, pool_size
    FROM (SELECT *, count(*) OVER (PARTITION BY league_alias) AS pool_size FROM player_leaderboard)
    WHERE pool_size >= 5
), cases AS (
    -- One case for each number of better players who can be drawn without displacing this one.
    SELECT *, least(shortlist_size, pool_size) AS drawn, league_rank - 1 AS better, pool_size - league_rank AS worse,
        unnest([0, 1, 2, 3, 4]) AS ahead
    FROM players
)
SELECT league_alias, shortlist_size, player_id, league_rank, pool_size, drawn / pool_size AS shortlist_chance,
    sum(CASE WHEN ahead > better OR drawn - 1 - ahead > worse THEN 0 ELSE exp(
        lgamma(better + 1) - lgamma(ahead + 1) - lgamma(better - ahead + 1)
        + lgamma(worse + 1) - lgamma(drawn - ahead) - lgamma(worse - drawn + ahead + 2)
        - lgamma(pool_size + 1) + lgamma(drawn + 1) + lgamma(pool_size - drawn + 1)) END) AS team_chance
FROM cases
GROUP BY ALL
