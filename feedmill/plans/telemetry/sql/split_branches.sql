-- The rows that the sound lines give in the two outputs, with the file that each came from.
-- uses: telemetry_diagnostics, telemetry_implement_rows
SELECT file_name, 'vehicle' AS branch, sound.vehicle_id, timestamp_text, latitude, engine_rpm, odometer_km,
       sound.error_code, engine_temp_c
FROM sound_telemetry AS sound LEFT JOIN telemetry_diagnostics USING (line_id)
UNION ALL BY NAME
SELECT file_name, 'implement' AS branch, implement_id, flow_rate_l_min, nitrogen_ppm
FROM telemetry_implement_rows JOIN sound_telemetry USING (line_id)
