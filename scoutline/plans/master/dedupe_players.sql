-- uses: typed_players
SELECT DISTINCT * FROM typed_players
