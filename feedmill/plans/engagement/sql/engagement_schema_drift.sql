WITH RECURSIVE members AS (
    SELECT $utc(lines.received_at) AS received_at, '' AS json_path, $json(line) AS value FROM engagement_lines AS lines
    UNION ALL
    SELECT received_at, json_path || '/' || replace(replace(unnest(json_keys(value)), '~', '~0'), '/', '~1'),
           unnest(json_extract(value, '$.*'))
    FROM members
    WHERE json_type(value) = 'OBJECT'
)
SELECT json_path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       json_path IN ('/FanID', '/RaceID', '/Timestamp', '/ViewerLocationCountry', '/DeviceType',
                     '/EngagementMetric_secondswatched', '/PredictionClicked', '/MerchandisingClicked') AS declared,
       count(*) AS line_count, min(received_at) AS first_received, max(received_at) AS last_received
FROM members
WHERE json_path != ''
GROUP BY 1, 2
