-- uses: typed_players
SELECT player_id, player_name, count(*) AS records FROM typed_players GROUP BY ALL
