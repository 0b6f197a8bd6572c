-- uses: event_bodies
WITH objects AS (
    SELECT * EXCLUDE (body),
        CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN body::JSON END AS event
    FROM event_bodies
), named AS (
    SELECT *, list_filter(json_keys(event), lambda k: k NOT IN ('metadata', 'platformGameId'))[1] AS event_name,
        event -> '$.metadata' AS metadata
    FROM objects
)
SELECT *,
    event -> ('/' || replace(replace(event_name, '~', '~0'), '/', '~1')) AS payload,
    CASE WHEN json_type(metadata, '$.sequenceNumber') LIKE '%BIGINT'
        THEN try_cast(metadata ->> '$.sequenceNumber' AS BIGINT) END AS seq_num,
    CASE WHEN json_type(metadata, '$.currentGamePhase.roundNumber') LIKE '%BIGINT'
        THEN try_cast(metadata ->> '$.currentGamePhase.roundNumber' AS INT) END AS round_num,
    CASE WHEN regexp_full_match(metadata ->> '$.wallTime', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
        THEN try_strptime(metadata ->> '$.wallTime', '%Y-%m-%dT%H:%M:%S.%gZ') END AS wall_time
FROM named
