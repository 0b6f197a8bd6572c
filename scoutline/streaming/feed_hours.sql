-- uses: parsed_events
SELECT league_alias, date_trunc('hour', wall_time) AS window_start, count(*) AS events,
    count(*) FILTER (event_name = 'damageEvent') AS hits, count(*) FILTER (delay > 600000) AS late_events,
    max(delay) AS max_delay_ms
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(wall_time)) / 1000)::BIGINT AS delay FROM parsed_events)
WHERE wall_time IS NOT NULL
GROUP BY ALL
