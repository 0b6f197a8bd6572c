-- uses: requested_players, scoped_form
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY kills_per_game DESC, net_damage_per_game DESC, player_id)::INT
        AS team_rank,
    player_id, games, kills_per_game, net_damage_per_game, count(*) OVER (PARTITION BY request_id) AS candidates
FROM requested_players JOIN scoped_form USING (player_id)
WHERE wanted_league IS NOT DISTINCT FROM league_alias
