-- uses: parsed_events
SELECT league_alias, year, event_name,
    CASE WHEN event_name IS NULL THEN 'quarantined'
        WHEN event_name IN ('snapshot', 'observerTarget') THEN 'dropped'
        ELSE 'kept' END AS outcome,
    count(*) AS events
FROM parsed_events
GROUP BY ALL
