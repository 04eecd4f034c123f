WITH cells AS (
    FROM (
        SELECT account_id, timestamp,
            COLUMNS(* EXCLUDE (account_id, timestamp, segment, has_loan))::DOUBLE
        FROM stored_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, timestamp))))
),
latest AS (
    SELECT account_id, feature, if(isfinite(value), value, NULL) AS value
    FROM cells
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY account_id)
),
requests AS MATERIALIZED (
    SELECT export_name, config::JSON AS doc FROM export_requests WHERE json_valid(config)
),
outputs AS (
    SELECT export_name, c.key AS feature, c.value ->> '$' AS alias, c.type AS kind
    FROM requests, json_each(doc, '$.columns') c
),
conditions AS (
    SELECT
        export_name,
        f.value ->> 'feature' AS feature,
        f.value ->> 'op' AS op,
        TRY_CAST((f.value -> 'value')::VARCHAR AS DOUBLE) AS bound
    FROM requests, json_each(doc, '$.filter') f
    WHERE json_type(doc, '$.filter') = 'ARRAY'
),
invalid AS (
    SELECT export_name
    FROM requests
    WHERE (json_type(doc, '$.columns') = 'OBJECT'
        AND coalesce(json_type(doc, '$.filter'), 'NULL') IN ('ARRAY', 'NULL')
        AND (doc ->> 'sink') IN ('csv', 'json', 'parquet')) IS NOT TRUE
    UNION ALL
    SELECT export_name
    FROM outputs
    QUALIFY count(*) OVER (PARTITION BY export_name, alias) > 1 OR kind <> 'VARCHAR'
        OR alias IN ('', 'account_id') OR feature NOT IN (SELECT feature FROM latest)
    UNION ALL
    SELECT export_name
    FROM conditions
    WHERE (op IN ('>=', '<', '=') AND bound IS NOT NULL
        AND feature IN (SELECT feature FROM latest)) IS NOT TRUE
),
failing AS (
    SELECT export_name, account_id
    FROM conditions
    JOIN latest USING (feature)
    WHERE CASE op WHEN '>=' THEN value >= bound WHEN '<' THEN value < bound ELSE value = bound END
        IS NOT TRUE
)
SELECT export_name, account_id, alias, value
FROM outputs
JOIN latest USING (feature)
ANTI JOIN invalid USING (export_name)
ANTI JOIN failing USING (export_name, account_id)
