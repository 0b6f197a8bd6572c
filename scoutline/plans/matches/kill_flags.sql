-- uses: parsed_hits
SELECT league_alias, year, platform_game_id, kill_event, is_kill, count(*) AS hits FROM parsed_hits GROUP BY ALL
