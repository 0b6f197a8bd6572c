-- uses: ranked_candidates
SELECT request_id, team_rank AS pick_no, CASE WHEN team_rank IN (1, 3, 5, 7, 9) THEN 1 ELSE 2 END AS team_no,
    team_rank <= 2 AS is_captain, player_id, games, kills_per_game, net_damage_per_game
FROM ranked_candidates
WHERE candidates >= 10 AND team_rank <= 10
