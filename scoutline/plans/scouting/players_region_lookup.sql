-- uses: served_player_regions
SELECT request_id, list_pos, player_id, league_region
FROM (
    SELECT request_id, (generate_subscripts(player_ids, 1) - 1)::INT AS list_pos, unnest(player_ids) AS player_id
    FROM team_requests)
LEFT JOIN served_player_regions USING (player_id)
