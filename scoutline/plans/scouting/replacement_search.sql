-- uses: scoped_form, served_player_regions
SELECT r.request_id,
    row_number() OVER (PARTITION BY r.request_id
        ORDER BY c.kills_per_game DESC, c.net_damage_per_game DESC, c.player_id)::INT AS choice_rank,
    c.player_id, c.team_role, c.games, c.kills_per_game, c.net_damage_per_game
FROM team_requests r
JOIN scoped_form gone ON gone.player_id = r.unavailable_id AND gone.league_alias IS NOT DISTINCT FROM r.league_alias
JOIN scoped_form c ON c.team_role = gone.team_role AND c.league_alias IS NOT DISTINCT FROM r.league_alias
WHERE c.player_id <> r.unavailable_id
    AND list_contains(r.player_ids, c.player_id) IS NOT TRUE
    AND (r.league_region IS NULL OR EXISTS (
        FROM served_player_regions p WHERE p.player_id = c.player_id AND p.league_region = r.league_region))
QUALIFY choice_rank <= 3
