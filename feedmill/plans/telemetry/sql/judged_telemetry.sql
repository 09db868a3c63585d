-- Each telemetry line with its parsed document and the reason why it is bad, if it is.
-- uses: declared_members
WITH parsed AS MATERIALIZED (SELECT *, $json(line) AS doc FROM telemetry_lines),
members AS (
    SELECT line_id, pointer, json_extract(doc, pointer) AS value
    FROM (SELECT *, unnest((SELECT list(pointer) FROM declared_members)) AS pointer FROM parsed)
),
checked AS (
    SELECT line_id, pointer, rule, nullable, value FROM members JOIN declared_members USING (pointer)
    UNION ALL
    SELECT line_id, '/Diagnostic_Data/wear', 'any float', false,
           unnest(json_extract(doc, '$.Diagnostic_Data.Component_Wear_Indicators.*'))
    FROM parsed
),
faults AS (
    SELECT line_id, min(branch) AS branch, list(DISTINCT split_part(pointer, '/', 2)) AS bad_fields
    FROM (
        SELECT *, json_type(value) AS kind, value ->> '$' AS text,
               CASE WHEN pointer LIKE '/Diagnostic_Data%' THEN 2 WHEN pointer LIKE '/Implement%' THEN 3 ELSE 1 END
                   AS branch
        FROM checked
    )
    WHERE NOT coalesce(CASE
        WHEN kind IS NULL THEN branch > 1
        WHEN kind = 'NULL' THEN nullable
        WHEN rule = 'string' THEN kind = 'VARCHAR'
        WHEN rule = 'object' THEN kind = 'OBJECT'
        WHEN rule = 'object or blank' THEN kind = 'OBJECT' OR value::VARCHAR IN ('[]', '""', 'false', '0', '0.0', '-0.0')
        WHEN kind = 'BOOLEAN' THEN rule LIKE 'any %'
        WHEN kind = 'VARCHAR' AND NOT (rule = 'any int' AND $is_integer(text) OR rule = 'any float' AND $is_number(text))
            THEN false
        WHEN rule = 'int' THEN kind != 'DOUBLE' AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN rule = 'long' THEN kind != 'DOUBLE' AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN rule = 'any int' THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS INTEGER) IS NOT NULL
        WHEN rule = 'double' THEN isfinite(try_cast(text AS DOUBLE))
        ELSE isfinite(try_cast(text AS FLOAT))
    END, false)
    GROUP BY line_id
)
SELECT line_id, file_name, line_no, $utc(parsed.received_at) AS received_at, sender_id, line, doc, bad_fields,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
            ELSE ['vehicle', 'diagnostics', 'implement'][branch] END AS reason
FROM parsed LEFT JOIN faults USING (line_id)
