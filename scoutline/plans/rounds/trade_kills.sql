-- uses: enemy_kills
SELECT league_alias, year, platform_game_id, k.event_pos, round_num, k.causer_id AS killer_id, k.victim_id,
    revenge.causer_id AS avenger_id, epoch_ms(revenge.wall_time) - epoch_ms(k.wall_time) AS delay_ms
FROM enemy_kills k JOIN enemy_kills revenge USING (league_alias, year, platform_game_id, round_num)
WHERE revenge.victim_id = k.causer_id AND revenge.event_pos > k.event_pos AND delay_ms BETWEEN 0 AND 3000
