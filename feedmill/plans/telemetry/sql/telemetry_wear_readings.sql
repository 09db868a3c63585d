-- uses: sound_telemetry
SELECT line_id, component, vehicle_id, timestamp_text,
       (CASE sent WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE sent END)::FLOAT AS wear
FROM (
    SELECT *, unnest(json_keys(doc, '$.Diagnostic_Data.Component_Wear_Indicators')) AS component,
           unnest(doc ->> '$.Diagnostic_Data.Component_Wear_Indicators.*') AS sent
    FROM sound_telemetry
)
