-- uses: folder_player_regions
SELECT league_region, player_id FROM folder_player_regions
