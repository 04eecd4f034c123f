WITH objects AS MATERIALIZED (
    SELECT line::JSON AS doc
    FROM visit_json
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
),
typed AS (
    SELECT
        TRY_CAST(doc ->> 'visit_id' AS BIGINT) AS visit_id,
        doc ->> 'visitor_id' AS visitor_id,
        TRY_CAST(doc ->> 'account_id' AS BIGINT) AS account_id,
        TRY_CAST(doc ->> 'event_time' AS TIMESTAMP) AS event_time,
        doc ->> 'event_type' AS event_type,
        TRY_CAST(doc ->> 'dwell_ms' AS INTEGER) AS dwell_ms,
        doc ->> 'campaign' AS campaign,
        doc ->> '$.device.kind' AS device_kind,
        doc ->> '$.device.os' AS device_os,
        CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN doc ->> '$.tags[*]' END AS tags,
        doc
    FROM objects
)
SELECT * EXCLUDE (doc)
FROM typed
WHERE visit_id IS NOT NULL AND json_type(doc, '$.visit_id') LIKE '%BIGINT'
    AND json_type(doc, '$.visitor_id') = 'VARCHAR'
    AND event_time IS NOT NULL
    AND regexp_full_match(
        doc ->> 'event_time', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
    AND ((doc ->> 'account_id') IS NULL
        OR account_id IS NOT NULL AND json_type(doc, '$.account_id') LIKE '%BIGINT')
    AND ((doc ->> 'dwell_ms') IS NULL
        OR dwell_ms IS NOT NULL AND json_type(doc, '$.dwell_ms') LIKE '%BIGINT')
    AND (event_type IS NULL OR json_type(doc, '$.event_type') = 'VARCHAR')
    AND (campaign IS NULL OR json_type(doc, '$.campaign') = 'VARCHAR')
    AND ((doc ->> 'device') IS NULL OR json_type(doc, '$.device') = 'OBJECT')
    AND (device_kind IS NULL OR json_type(doc, '$.device.kind') = 'VARCHAR')
    AND (device_os IS NULL OR json_type(doc, '$.device.os') = 'VARCHAR')
    AND ((doc ->> 'tags') IS NULL
        OR tags IS NOT NULL AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.tags[*]')))
