-- uses: diagnostic_numbers
SELECT line_id, vehicle_id, error_code,
       coalesce(doc ->> '$.Diagnostic_Data.Warning_Lights.CheckEngineLight', '') AS check_engine_light,
       coalesce(doc ->> '$.Diagnostic_Data.Warning_Lights.LowOilPressure', '') AS low_oil_pressure,
       numbers.* EXCLUDE (line_id), wear_count
FROM sound_telemetry JOIN (
    SELECT line_id,
           (max(stored) FILTER (field_name = 'Engine'))::INTEGER AS engine_temp_c,
           (max(stored) FILTER (field_name = 'Transmission'))::INTEGER AS transmission_temp_c,
           (max(stored) FILTER (field_name = 'HydraulicSystem'))::INTEGER AS hydraulic_temp_c,
           (max(stored) FILTER (field_name = 'Vibration_Index_X'))::FLOAT AS vibration_x,
           (max(stored) FILTER (field_name = 'Vibration_Index_Y'))::FLOAT AS vibration_y,
           (max(stored) FILTER (field_name = 'Vibration_Index_Z'))::FLOAT AS vibration_z
    FROM diagnostic_numbers
    GROUP BY line_id
) AS numbers USING (line_id)
