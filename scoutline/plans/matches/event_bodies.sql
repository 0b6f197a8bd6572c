-- The events to parse: those of the live feed.
SELECT league_alias, year, platform_game_id, event_pos, received_at, body FROM game_events
