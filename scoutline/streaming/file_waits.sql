-- uses: first_valid_mappings
SELECT league_alias, year, platform_game_id,
    CASE WHEN m.received_at IS NULL THEN 'waiting'
        WHEN m.received_at > f.received_at THEN 'late_mapping'
        ELSE 'ready' END AS status,
    esports_game_id,
    CASE WHEN status <> 'waiting' THEN greatest(epoch_us(m.received_at) - epoch_us(f.received_at), 0) // 1000 END
        AS wait_ms
FROM game_files f LEFT JOIN first_valid_mappings m USING (league_alias, platform_game_id)
