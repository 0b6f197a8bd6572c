SELECT league_alias, year, esports_game_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    count(DISTINCT team_id) AS teams, count(DISTINCT player_id) AS players,
    sum(damage_dealt - damage_taken)::BIGINT AS damage_gap,
    CASE WHEN distinct_rows < 20 THEN 'short'
        WHEN distinct_rows > 20 THEN 'excess'
        WHEN row_count > distinct_rows THEN 'repeated'
        WHEN damage_gap <> 0 THEN 'unbalanced'
        ELSE 'ok' END AS status
FROM (SELECT *, count(*) AS copies FROM stored_stats GROUP BY ALL)
GROUP BY league_alias, year, esports_game_id
