-- uses: parsed_events
SELECT league_alias, year, platform_game_id,
    count(*) AS events,
    count(*) - count(seq_num) AS unnumbered,
    count(seq_num) - count(DISTINCT seq_num) AS resent,
    coalesce(max(seq_num) - min(seq_num) + 1 - count(DISTINCT seq_num), 0) AS lost,
    count(*) FILTER (seq_num < highest_before) AS out_of_order,
    count(*) FILTER (json_type(event, '$.platformGameId') = 'VARCHAR'
        AND (event ->> '$.platformGameId') <> platform_game_id) AS foreign_ids
FROM (
    SELECT *, max(seq_num) OVER (PARTITION BY league_alias, year, platform_game_id ORDER BY event_pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest_before
    FROM parsed_events)
GROUP BY ALL
