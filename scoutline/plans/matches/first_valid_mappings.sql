-- uses: checked_mappings
SELECT * FROM checked_mappings
WHERE fault IS NULL
QUALIFY file_pos = min(file_pos) OVER (PARTITION BY league_alias, platform_game_id)
