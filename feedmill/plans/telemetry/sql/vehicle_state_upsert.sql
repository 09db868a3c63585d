-- uses: sound_telemetry
WITH timed AS (SELECT * FROM sound_telemetry WHERE event_time IS NOT NULL),
latest AS (SELECT DISTINCT ON (vehicle_id) * FROM timed ORDER BY event_time DESC, line_id DESC),
diagnosed AS (SELECT DISTINCT ON (vehicle_id) * FROM timed WHERE has_diagnostics ORDER BY event_time DESC, line_id DESC)
SELECT vehicle_id, latest.line_id, latest.event_time, latest.latitude, latest.longitude,
       (latest.doc ->> '$.Fuel_Level_Percentage')::INTEGER AS fuel_level_percentage, latest.odometer_km,
       diagnosed.event_time AS diagnosed_at, diagnosed.error_code
FROM latest LEFT JOIN diagnosed USING (vehicle_id)
