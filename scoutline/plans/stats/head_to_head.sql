-- uses: two_team_games
SELECT team_a, team_b, count(*) AS games,
    count(*) FILTER (kills > 0) AS a_ahead, count(*) FILTER (kills < 0) AS b_ahead, count(*) FILTER (kills = 0) AS tied,
    sum(kills)::BIGINT AS kill_margin, sum(damage)::BIGINT AS damage_margin, max(year) AS last_year
FROM two_team_games
GROUP BY ALL
