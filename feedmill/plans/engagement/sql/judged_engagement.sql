-- Each engagement line with its fields, null where they aren't of their declared type, and its verdict.
WITH fields AS (
    SELECT line_id, file_name, line_no, $utc(parsed.received_at) AS received_at, line, doc,
           if(json_type(doc, '$.FanID') = 'VARCHAR', doc ->> '$.FanID', NULL) AS fan_id,
           if(json_type(doc, '$.RaceID') = 'VARCHAR', doc ->> '$.RaceID', NULL) AS race_id,
           if(json_type(doc, '$.Timestamp') = 'VARCHAR', doc ->> '$.Timestamp', NULL) AS timestamp_text,
           if(json_type(doc, '$.ViewerLocationCountry') = 'VARCHAR', doc ->> '$.ViewerLocationCountry', NULL)
               AS country,
           if(json_type(doc, '$.DeviceType') = 'VARCHAR', doc ->> '$.DeviceType', NULL) AS device_type,
           if(json_type(doc, '$.EngagementMetric_secondswatched') IN ('BIGINT', 'UBIGINT'),
              try_cast(doc ->> '$.EngagementMetric_secondswatched' AS INTEGER), NULL) AS seconds_watched,
           if(json_type(doc, '$.PredictionClicked') = 'BOOLEAN', (doc ->> '$.PredictionClicked') = 'true', NULL)
               AS prediction_clicked,
           if(json_type(doc, '$.MerchandisingClicked') = 'BOOLEAN', (doc ->> '$.MerchandisingClicked') = 'true', NULL)
               AS merchandising_clicked
    FROM (SELECT *, $json(line) AS doc FROM engagement_lines) AS parsed
)
SELECT *, $clock_time(timestamp_text) AS event_time,
       [name FOR name IN [
           if(device_type IS NULL, 'DeviceType', NULL),
           if(seconds_watched IS NULL, 'EngagementMetric_secondswatched', NULL),
           if(fan_id IS NULL, 'FanID', NULL),
           if(merchandising_clicked IS NULL, 'MerchandisingClicked', NULL),
           if(prediction_clicked IS NULL, 'PredictionClicked', NULL),
           if(race_id IS NULL, 'RaceID', NULL),
           if(country IS NULL, 'ViewerLocationCountry', NULL)
       ] IF name IS NOT NULL] AS faults,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
            WHEN event_time IS NULL THEN 'timestamp'
            WHEN len(faults) > 0 THEN 'schema' END AS reason
FROM fields
