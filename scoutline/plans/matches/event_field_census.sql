-- uses: parsed_events
WITH fields AS (
    SELECT league_alias, year, platform_game_id, event_name, payload,
        unnest(list_distinct(json_keys(payload))) AS field_name
    FROM parsed_events
    WHERE json_type(payload) = 'OBJECT'
), typed AS (
    SELECT *, json_type(payload, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS stored_type FROM fields
)
SELECT event_name, field_name,
    CASE WHEN stored_type = 'VARCHAR' THEN 'string'
        WHEN stored_type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(stored_type)
        ELSE 'number' END AS json_type,
    count(*) AS events, count(DISTINCT (league_alias, year, platform_game_id)) AS logs,
    min(year) AS first_year, max(year) AS last_year
FROM typed
GROUP BY ALL
