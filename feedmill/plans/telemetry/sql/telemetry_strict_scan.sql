-- uses: telemetry_diagnostics, telemetry_implement_rows
WITH first_faults AS (
    SELECT line_id, file_name, line_no, reason
    FROM judged_telemetry
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1
)
SELECT line_id, file_name, line_no, reason, sound.vehicle_id, sound.timestamp_text, latitude, longitude, engine_rpm,
       odometer_km, diagnostics.error_code, engine_temp_c, diagnostics.wear_count, implement_id, flow_rate_l_min,
       nitrogen_ppm
FROM sound_telemetry AS sound
LEFT JOIN telemetry_diagnostics AS diagnostics USING (line_id)
LEFT JOIN telemetry_implement_rows USING (line_id)
WHERE file_name NOT IN (SELECT file_name FROM first_faults)
UNION ALL BY NAME
FROM first_faults
