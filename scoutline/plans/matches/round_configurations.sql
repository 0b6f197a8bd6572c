-- uses: configurations
SELECT league_alias, year, platform_game_id, config_round AS round_num, event_pos AS config_pos, attacker_slot, players
FROM configurations
WHERE config_round IS NOT NULL AND players > 0
QUALIFY event_pos = min(event_pos) OVER (PARTITION BY league_alias, year, platform_game_id, config_round)
