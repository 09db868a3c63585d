-- uses: sound_telemetry
SELECT line_id, vehicle_id, timestamp_text, latitude, longitude, engine_rpm,
       (doc ->> '$.Engine_Load_Percentage')::INTEGER AS engine_load_percentage,
       (doc ->> '$.Fuel_Level_Percentage')::INTEGER AS fuel_level_percentage,
       (doc ->> '$.Fuel_Consumption_Rate_L_hr')::FLOAT AS fuel_consumption_rate_l_hr,
       (doc ->> '$.Speed_km_h')::FLOAT AS speed_km_h,
       odometer_km,
       (doc ->> '$.Operating_Hours')::FLOAT AS operating_hours,
       (doc ->> '$.Hydraulic_Pressure_psi')::INTEGER AS hydraulic_pressure_psi,
       (doc ->> '$.Hydraulic_Fluid_Temp_C')::INTEGER AS hydraulic_fluid_temp_c,
       (doc ->> '$.Engine_Coolant_Temp_C')::INTEGER AS engine_coolant_temp_c,
       (doc ->> '$.Battery_Voltage_V')::FLOAT AS battery_voltage_v,
       doc ->> '$.Gear_Engaged' AS gear_engaged,
       (doc ->> '$.Accelerator_Pedal_Position_Percentage')::INTEGER AS accelerator_pedal_position_percentage,
       (doc ->> '$.Brake_Pedal_Position_Percentage')::INTEGER AS brake_pedal_position_percentage,
       has_diagnostics
FROM sound_telemetry
