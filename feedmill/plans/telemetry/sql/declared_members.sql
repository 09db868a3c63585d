-- Every declared member of a telemetry line: its pointer, what it must be, and whether it may be null.
SELECT parent || '/' || name AS pointer, rule, nullable
FROM (
    SELECT parent, unnest(keys) AS name, rule, nullable
    FROM (VALUES
        ('', ['Vehicle_ID', 'Timestamp', 'Gear_Engaged'], 'string', false),
        ('', ['GPS_Coordinates'], 'object', false),
        ('/GPS_Coordinates', ['Latitude', 'Longitude'], 'double', false),
        ('', ['Engine_RPM', 'Engine_Load_Percentage', 'Fuel_Level_Percentage', 'Hydraulic_Pressure_psi',
              'Hydraulic_Fluid_Temp_C', 'Engine_Coolant_Temp_C', 'Accelerator_Pedal_Position_Percentage',
              'Brake_Pedal_Position_Percentage'], 'int', false),
        ('', ['Fuel_Consumption_Rate_L_hr', 'Speed_km_h', 'Odometer_km', 'Operating_Hours', 'Battery_Voltage_V'],
         'float', false),
        ('', ['Diagnostic_Data'], 'object or blank', true),
        ('/Diagnostic_Data', ['Error_Code'], 'string', true),
        ('/Diagnostic_Data', ['Warning_Lights', 'Component Temperatures_C', 'Vibration', 'Component_Wear_Indicators'],
         'object', false),
        ('/Diagnostic_Data/Warning_Lights', ['CheckEngineLight', 'LowOilPressure'], 'string', false),
        ('/Diagnostic_Data/Component Temperatures_C', ['Engine', 'Transmission', 'HydraulicSystem'], 'any int', false),
        ('/Diagnostic_Data/Vibration', ['Vibration_Index_X', 'Vibration_Index_Y', 'Vibration_Index_Z'],
         'any float', false),
        ('', ['Implement'], 'object', true),
        ('/Implement', ['Implement_ID'], 'string', true),
        ('/Implement', ['Section_Control_Status'], 'object', true),
        ('/Implement/Section_Control_Status', ['Section1', 'Section2', 'Section3'], 'string', true),
        ('/Implement', ['Flow_Rate_L_min', 'Seed_Rate_seeds_per_sq_m'], 'double', true),
        ('/Implement', ['Yield_Monitor_Data', 'Soil_Sensor_Data'], 'object', false),
        ('/Implement/Yield_Monitor_Data',
         ['Yield_Moisture_Content_Percentage', 'Yield_Mass_Flow_Rate_kg_s', 'Yield_Rate_Per_Hectare_kg_ha'],
         'double', true),
        ('/Implement/Soil_Sensor_Data', ['Soil_Moisture_Percentage', 'Soil_Temperature_C'], 'double', true),
        ('/Implement/Soil_Sensor_Data', ['Soil_Nutrient_Levels'], 'object', true),
        ('/Implement/Soil_Sensor_Data/Soil_Nutrient_Levels', ['Nitrogen_ppm', 'Phosphorus_ppm', 'Potassium_ppm'],
         'long', true)
    ) AS declared(parent, keys, rule, nullable)
)
