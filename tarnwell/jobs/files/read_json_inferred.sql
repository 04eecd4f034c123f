WITH objects AS MATERIALIZED (
    SELECT line::JSON AS doc
    FROM visit_json
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)
SELECT field.key AS field_name, count(*) AS filled_lines
FROM objects, json_each(doc) AS field
WHERE field.type <> 'NULL'
GROUP BY ALL
