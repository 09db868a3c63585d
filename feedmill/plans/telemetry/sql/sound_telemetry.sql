-- The sound telemetry lines, with the values that several statements need.
-- uses: judged_telemetry
WITH sound AS MATERIALIZED (
    SELECT *, doc ->> '$.Vehicle_ID' AS vehicle_id, doc ->> '$.Timestamp' AS timestamp_text
    FROM judged_telemetry
    WHERE reason IS NULL
)
SELECT *, $feed_time(timestamp_text) AS event_time,
       (doc ->> '$.GPS_Coordinates.Latitude')::DOUBLE AS latitude,
       (doc ->> '$.GPS_Coordinates.Longitude')::DOUBLE AS longitude,
       (doc ->> '$.Engine_RPM')::INTEGER AS engine_rpm,
       (doc ->> '$.Odometer_km')::FLOAT AS odometer_km,
       doc ->> '$.Diagnostic_Data.Error_Code' AS error_code,
       coalesce(len(json_keys(doc, '$.Diagnostic_Data')) > 0, false) AS has_diagnostics,
       coalesce(len(json_keys(doc, '$.Diagnostic_Data.Component_Wear_Indicators')), 0)::INTEGER AS wear_count,
       if(json_type(doc, '$.Implement') = 'OBJECT', json_extract(doc, '$.Implement'), NULL) AS implement
FROM sound
