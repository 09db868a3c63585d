SELECT * FROM (
    SELECT event_id, event_type,
           CASE WHEN k_type IS NULL THEN 0
                WHEN k_type = 'BOOLEAN' THEN (k_text = 'true')::INTEGER
                WHEN k_type != 'VARCHAR' OR $is_integer(k_text) THEN try_cast(trunc(try_cast(k_text AS DOUBLE)) AS INTEGER)
           END AS k,
           CASE coalesce(json_type(doc, '$.channel'), 'absent')
                WHEN 'absent' THEN 'unknown' WHEN 'VARCHAR' THEN doc ->> '$.channel' END AS channel
    FROM (
        SELECT *, json_type(doc, '$.k') AS k_type, doc ->> '$.k' AS k_text
        FROM (SELECT *, $json(props) AS doc FROM events)
    )
    WHERE json_type(doc) = 'OBJECT'
)
WHERE k IS NOT NULL AND channel IS NOT NULL
