-- uses: sound_telemetry
SELECT DISTINCT ON (line) vehicle_id, timestamp_text, latitude, longitude, engine_rpm, odometer_km FROM sound_telemetry
