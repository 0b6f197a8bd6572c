-- uses: player_regions
SELECT DISTINCT * FROM player_regions
