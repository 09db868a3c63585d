-- uses: sound_telemetry
SELECT line_id, vehicle_id, timestamp_text, implement ->> '$.Implement_ID' AS implement_id,
       coalesce(json_type(implement, '$.Section_Control_Status') = 'OBJECT', false) AS has_sections,
       implement ->> '$.Section_Control_Status.Section1' AS section1,
       implement ->> '$.Section_Control_Status.Section2' AS section2,
       implement ->> '$.Section_Control_Status.Section3' AS section3,
       (implement ->> '$.Flow_Rate_L_min')::DOUBLE AS flow_rate_l_min,
       (implement ->> '$.Seed_Rate_seeds_per_sq_m')::DOUBLE AS seed_rate_seeds_per_sq_m,
       (harvest ->> '$.Yield_Moisture_Content_Percentage')::DOUBLE AS yield_moisture_content_percentage,
       (harvest ->> '$.Yield_Mass_Flow_Rate_kg_s')::DOUBLE AS yield_mass_flow_rate_kg_s,
       (harvest ->> '$.Yield_Rate_Per_Hectare_kg_ha')::DOUBLE AS yield_rate_per_hectare_kg_ha,
       (soil ->> '$.Soil_Moisture_Percentage')::DOUBLE AS soil_moisture_percentage,
       (soil ->> '$.Soil_Temperature_C')::DOUBLE AS soil_temperature_c,
       coalesce(json_type(soil, '$.Soil_Nutrient_Levels') = 'OBJECT', false) AS has_nutrients,
       (soil ->> '$.Soil_Nutrient_Levels.Nitrogen_ppm')::BIGINT AS nitrogen_ppm,
       (soil ->> '$.Soil_Nutrient_Levels.Phosphorus_ppm')::BIGINT AS phosphorus_ppm,
       (soil ->> '$.Soil_Nutrient_Levels.Potassium_ppm')::BIGINT AS potassium_ppm
FROM (
    SELECT *, json_extract(implement, '$.Yield_Monitor_Data') AS harvest,
           json_extract(implement, '$.Soil_Sensor_Data') AS soil
    FROM sound_telemetry
    WHERE implement IS NOT NULL
)
